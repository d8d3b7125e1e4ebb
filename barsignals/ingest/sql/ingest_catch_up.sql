-- uses: delivered_bars
WITH deliveries AS (
    SELECT ticker_id, received_at,
           max(max(fetched_at)) OVER (
               PARTITION BY ticker_id ORDER BY received_at ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
           ) AS newest_before
    FROM delivered_bars
    GROUP BY ticker_id, received_at
)
SELECT * EXCLUDE (id) FROM raw_prices
UNION ALL
SELECT ticker_id, fetched_at, received_at, open, high, low, close, adj_close, volume
FROM delivered_bars JOIN deliveries USING (ticker_id, received_at)
WHERE is_new AND coalesce(fetched_at > newest_before, true)
QUALIFY feed_id = max(feed_id) OVER (PARTITION BY ticker_id, received_at, fetched_at)
