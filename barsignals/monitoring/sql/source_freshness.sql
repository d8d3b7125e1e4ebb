SELECT ticker_id, symbol,
       max(fetched_at) AS last_bar_at,
       max(ingested_at) AS last_ingested_at,
       (epoch_us(TIMESTAMPTZ '2026-03-28 00:00:00+00') - epoch_us(last_ingested_at)) / 1e6 AS age_seconds,
       CASE WHEN count(id) = 0 THEN 'never' WHEN age_seconds > 86400 THEN 'stale' ELSE 'fresh' END AS status
FROM tickers LEFT JOIN raw_prices USING (ticker_id)
WHERE is_active
GROUP BY ticker_id, symbol
