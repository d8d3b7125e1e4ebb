-- uses: bar_sets
-- Prices become whole ten-thousandths and returns whole thousandths, so that rounding is exact.
SELECT *,
       CAST(adj_close * 10000 AS HUGEINT) AS price,
       lag(price) OVER (PARTITION BY bar_set, ticker_id ORDER BY fetched_at) AS earlier,
       price - earlier AS move,
       sign(move) * ((2000 * abs(move) + earlier) // (2 * earlier)) AS thousandths
FROM bar_sets
