-- uses: clean_feed_bars
WITH runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY feed_id)
           - row_number() OVER (PARTITION BY symbol, fetched_at, open, high, low, close, volume ORDER BY feed_id)
               AS run
    FROM clean_feed_bars
)
SELECT symbol, fetched_at, CAST(row_number() OVER versions AS INTEGER) AS version,
       open, high, low, close, volume,
       count(*) AS deliveries,
       arg_min(received_at, feed_id) AS valid_from,
       lead(arg_min(received_at, feed_id)) OVER versions AS valid_to
FROM runs
GROUP BY symbol, fetched_at, open, high, low, close, volume, run
WINDOW versions AS (PARTITION BY symbol, fetched_at ORDER BY min(feed_id))
