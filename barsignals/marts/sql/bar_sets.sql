-- uses: staged_prices, cycle_bars, quarter_hour_bars, latest_deliveries
-- The selections of valid bars that jobs evaluate, each as if no other bars existed.
SELECT 'all' AS bar_set, * FROM staged_prices
UNION ALL BY NAME
SELECT 'before_refresh' AS bar_set, * FROM staged_prices
WHERE ingested_at < TIMESTAMPTZ '2026-03-27 00:00:00+00'
UNION ALL BY NAME
SELECT 'in_order' AS bar_set, * FROM staged_prices
QUALIFY ingested_at <= min(ingested_at) OVER (PARTITION BY ticker_id ORDER BY fetched_at DESC)
UNION ALL BY NAME
SELECT 'after_cycle' AS bar_set, * FROM (FROM staged_prices UNION ALL BY NAME FROM cycle_bars)
UNION ALL BY NAME
SELECT 'after_ingest' AS bar_set, * FROM (
    FROM staged_prices
    UNION ALL BY NAME
    SELECT ticker_id, fetched_at, open, high, low, close, adj_close, volume
    FROM latest_deliveries SEMI JOIN watched_symbols USING (symbol)
    WHERE is_new AND adj_close > 0
)
UNION ALL BY NAME
SELECT 'quarter_hour' AS bar_set, * FROM quarter_hour_bars
