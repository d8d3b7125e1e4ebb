WITH lags AS (
    SELECT ticker_id,
           (epoch_us(ingested_at) - epoch_us(fetched_at)) / 1e6 AS lag,
           ingested_at > min(ingested_at) OVER (PARTITION BY ticker_id ORDER BY fetched_at DESC) AS overtaken
    FROM raw_prices
)
SELECT ticker_id,
       count(*) AS bars,
       min(lag) AS min_lag,
       list(lag ORDER BY lag)[(50 * bars + 99) // 100] AS median_lag,
       list(lag ORDER BY lag)[(95 * bars + 99) // 100] AS p95_lag,
       max(lag) AS max_lag,
       count(*) FILTER (lag > 3600) AS late_bars,
       count(*) FILTER (overtaken) AS out_of_order_bars
FROM lags
GROUP BY ticker_id
