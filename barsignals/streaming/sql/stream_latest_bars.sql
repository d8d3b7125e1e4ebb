-- uses: latest_deliveries
WITH newest AS (
    SELECT *,
           lag(close) OVER (PARTITION BY ticker_id ORDER BY fetched_at) AS prev_close,
           nullif(CAST(prev_close * 10000 AS HUGEINT), 0) AS earlier,
           CAST(close * 10000 AS HUGEINT) - earlier AS move
    FROM latest_deliveries
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker_id)
)
SELECT ticker_id, symbol, sector, fetched_at, received_at, close, volume, prev_close,
       sign(move * earlier) * ((2000 * abs(move) + abs(earlier)) // (2 * abs(earlier))) / 1e3 AS bar_return
FROM newest JOIN tickers USING (ticker_id, symbol)
