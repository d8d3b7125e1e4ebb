-- uses: fact_indicators
SELECT ticker_id, symbol, fetched_at,
       CAST(row_number() OVER (PARTITION BY ticker_id ORDER BY fetched_at) AS INTEGER) AS point,
       rsi_14,
       CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold' ELSE 'neutral' END AS zone
FROM fact_indicators JOIN tickers USING (ticker_id)
WHERE is_active
  AND fetched_at >= TIMESTAMPTZ '2026-03-16 00:00:00+00' AND fetched_at < TIMESTAMPTZ '2026-03-28 00:00:00+00'
