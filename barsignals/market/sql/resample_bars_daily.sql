-- uses: staged_prices
WITH days AS (
    SELECT ticker_id,
           CAST(timezone('America/New_York', fetched_at) AS DATE) AS trade_date,
           first(open ORDER BY fetched_at) FILTER (open IS NOT NULL) AS open,
           max(high) AS high,
           min(low) AS low,
           last(close ORDER BY fetched_at) FILTER (close IS NOT NULL) AS close,
           last(adj_close ORDER BY fetched_at) AS adj_close,
           CAST(sum(volume) AS BIGINT) AS volume,
           count(*) AS bars
    FROM staged_prices
    GROUP BY ALL
), moves AS (
    SELECT *,
           CAST(10000 * lag(adj_close) OVER (PARTITION BY ticker_id ORDER BY trade_date) AS HUGEINT) AS earlier,
           CAST(10000 * adj_close AS HUGEINT) - earlier AS move
    FROM days
)
SELECT * EXCLUDE (earlier, move),
       sign(move) * ((2000000 * abs(move) + earlier) // (2 * earlier)) / 1e6 AS day_return
FROM moves
