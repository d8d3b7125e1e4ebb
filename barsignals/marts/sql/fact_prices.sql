-- uses: returns_by_set
SELECT ticker_id, fetched_at, open, high, low, close, adj_close, volume, thousandths / 1e3 AS daily_return
FROM returns_by_set
WHERE bar_set = 'all'
