SELECT calls.call_id, calls.symbol, finished_at,
       count(DISTINCT feed_id) AS rows_on_time,
       min(received_at) AS first_received_at,
       count(feed_id) = 0 AS overdue
FROM fetch_calls AS calls
LEFT JOIN bar_feed
    ON bar_feed.call_id = calls.call_id AND received_at BETWEEN finished_at AND finished_at + INTERVAL 10 MINUTES
WHERE error IS NULL AND finished_at >= TIMESTAMPTZ '2026-03-30 00:00:00+00'
GROUP BY ALL
