-- uses: staged_prices
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT ticker_id, fetched_at, CAST(adj_close AS DOUBLE) AS price,
           row_number() OVER (PARTITION BY ticker_id ORDER BY fetched_at) AS step
    FROM staged_prices
), smoothed (ticker_id, fetched_at, step, fast, slow, signal) AS (
    SELECT ticker_id, fetched_at, step, price, price, CAST(0 AS DOUBLE) FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.ticker_id, steps.fetched_at, steps.step,
           fast + (price - fast) * 2 / 13 AS next_fast,
           slow + (price - slow) * 2 / 27 AS next_slow,
           signal + (next_fast - next_slow - signal) * 2 / 10
    FROM smoothed JOIN steps ON steps.ticker_id = smoothed.ticker_id AND steps.step = smoothed.step + 1
)
SELECT ticker_id, fetched_at, fast AS ema_12, slow AS ema_26, fast - slow AS macd_value, signal AS macd_signal
FROM smoothed
