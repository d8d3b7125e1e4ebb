-- uses: clean_feed_bars
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour_start,
       count(*) AS rows_received,
       count(*) - count(DISTINCT feed_id) AS rows_repeated,
       count(DISTINCT feed_id) FILTER (fetched_at IS NULL) AS rows_dropped,
       count(DISTINCT feed_id) FILTER (fetched_at IS NOT NULL) AS rows_clean,
       count(DISTINCT symbol) AS symbols,
       max(fetched_at) AS newest_bar_at
FROM bar_feed LEFT JOIN (SELECT feed_id, fetched_at FROM clean_feed_bars) USING (feed_id)
GROUP BY ALL
