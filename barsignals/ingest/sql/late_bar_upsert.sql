-- uses: latest_deliveries
SELECT ticker_id, fetched_at, id AS stored_id, ingested_at, open, high, low, close, adj_close, volume,
       'kept' AS change
FROM raw_prices ANTI JOIN latest_deliveries USING (ticker_id, fetched_at)
UNION ALL
SELECT ticker_id, fetched_at, id, TIMESTAMPTZ '2026-04-04 00:00:00+00', open, high, low, close, adj_close,
       volume, IF(id IS NULL, 'inserted', 'updated')
FROM latest_deliveries
LEFT JOIN (SELECT id, ticker_id, fetched_at FROM raw_prices) USING (ticker_id, fetched_at)
