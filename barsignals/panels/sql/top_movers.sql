-- uses: day_closes
WITH moves AS (
    SELECT *, IF(move > 0, 'gainer', 'loser') AS side, (2000000 * abs(move) + earlier) // (2 * earlier) AS size
    FROM day_closes JOIN tickers USING (ticker_id)
    WHERE is_active AND size > 0
)
SELECT trade_date, side,
       CAST(row_number() OVER (PARTITION BY trade_date, side ORDER BY size DESC, ticker_id) AS INTEGER) AS place,
       ticker_id, symbol, adj_close, sign(move) * size / 1e6 AS day_return
FROM moves
QUALIFY place <= 10
