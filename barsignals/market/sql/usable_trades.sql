SELECT DISTINCT trade_id, symbol, traded_at, received_at, price, shares,
       timezone('America/New_York', traded_at) AS local_at
FROM trades
WHERE symbol IS NOT NULL AND traded_at IS NOT NULL AND price > 0 AND shares > 0
