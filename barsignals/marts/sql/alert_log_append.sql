-- uses: alerts_by_set
SELECT ticker_id, fetched_at, alert_type, metric_value, threshold, IF(bar_set = 'all', 2, 1) AS logged_in_run
FROM alerts_by_set
WHERE bar_set IN ('before_refresh', 'all')
QUALIFY logged_in_run = min(logged_in_run) OVER (PARTITION BY ticker_id, fetched_at, alert_type)
