-- uses: staged_prices, true_ema_macd
WITH errors AS (
    SELECT ticker_id,
           abs(avg(adj_close) OVER (history ROWS 11 PRECEDING) - ema_12) / ema_12 AS fast,
           abs(avg(adj_close) OVER (history ROWS 25 PRECEDING) - ema_26) / ema_26 AS slow
    FROM staged_prices JOIN true_ema_macd USING (ticker_id, fetched_at)
    WINDOW history AS (PARTITION BY ticker_id ORDER BY fetched_at)
)
SELECT ticker_id, period, count(*) AS bars, avg(error) AS mean_error, max(error) AS max_error,
       count(*) FILTER (error > 0.02) AS bars_over_limit
FROM (SELECT ticker_id, unnest([12, 26]) AS period, unnest([fast, slow]) AS error FROM errors)
GROUP BY ALL
