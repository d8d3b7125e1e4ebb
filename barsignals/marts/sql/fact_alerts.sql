-- uses: alerts_by_set
SELECT ticker_id, fetched_at, alert_type, metric_value, threshold FROM alerts_by_set WHERE bar_set = 'all'
