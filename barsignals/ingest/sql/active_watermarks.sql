SELECT ticker_id, symbol, max(fetched_at) AS watermark, count(fetched_at) AS stored_bars
FROM tickers LEFT JOIN raw_prices USING (ticker_id)
WHERE is_active
GROUP BY ALL
