-- uses: staged_prices, fact_alerts
WITH dated AS (
    SELECT ticker_id, fetched_at,
           CAST(timezone('UTC', fetched_at) AS DATE) AS alert_date,
           count(*) OVER (PARTITION BY ticker_id, alert_date) AS bars
    FROM staged_prices
)
SELECT ticker_id, alert_date, alert_type, count(*) AS alerts, bars,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       min(metric_value) AS min_metric, max(metric_value) AS max_metric
FROM fact_alerts JOIN dated USING (ticker_id, fetched_at)
GROUP BY ALL
