-- uses: latest_deliveries
SELECT * EXCLUDE (id) FROM raw_prices
UNION ALL
SELECT ticker_id, fetched_at, received_at, open, high, low, close, adj_close, volume
FROM latest_deliveries
WHERE is_new
