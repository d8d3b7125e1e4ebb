-- uses: delivered_bars, watched_symbols
-- The valid bars that the cycle of 2026-04-02 19:00 UTC stores.
SELECT ticker_id, fetched_at, adj_close, volume
FROM delivered_bars SEMI JOIN watched_symbols USING (symbol)
WHERE is_new AND received_at <= TIMESTAMPTZ '2026-04-02 19:00:00+00'
  AND EXISTS (FROM market_calendar WHERE TIMESTAMPTZ '2026-04-02 19:00:00+00' BETWEEN open_utc AND close_utc)
QUALIFY feed_id = max(feed_id) OVER (PARTITION BY ticker_id, fetched_at) AND adj_close > 0
