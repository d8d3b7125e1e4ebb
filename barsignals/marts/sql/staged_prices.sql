SELECT ticker_id, fetched_at, ingested_at, open, high, low, close, adj_close, volume
FROM raw_prices
WHERE adj_close > 0 AND volume IS NOT NULL
