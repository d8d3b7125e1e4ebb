-- uses: clean_feed_bars
SELECT symbol, fetched_at,
       count(*) AS copies,
       count(DISTINCT received_at) AS deliveries,
       count(DISTINCT (open, high, low, close, volume)) AS variants,
       variants > 1 AS conflicting,
       max(feed_id) AS winning_feed_id
FROM clean_feed_bars
GROUP BY symbol, fetched_at
HAVING copies > 1
