-- uses: delivered_bars
SELECT * FROM delivered_bars QUALIFY feed_id = max(feed_id) OVER (PARTITION BY ticker_id, fetched_at)
