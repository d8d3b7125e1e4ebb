-- uses: evaluated_bars
SELECT ticker_id, fetched_at, IF(sma_20 > sma_50, 'up', 'down') AS direction, adj_close, sma_20, sma_50
FROM evaluated_bars
QUALIFY (sma_20 - sma_50) * lag(sma_20 - sma_50) OVER (PARTITION BY ticker_id ORDER BY fetched_at) < 0
