-- uses: staged_prices, fact_alerts
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker_id ORDER BY fetched_at DESC) AS age FROM staged_prices
), runs AS (
    SELECT *, age - row_number() OVER (PARTITION BY ticker_id, alert_type ORDER BY age) AS run
    FROM fact_alerts JOIN numbered USING (ticker_id, fetched_at)
)
SELECT ticker_id, alert_type, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS bars,
       arg_max(adj_close, age) AS start_price, arg_min(adj_close, age) AS end_price, min(age) = 1 AS ongoing
FROM runs
GROUP BY ticker_id, alert_type, run
