-- uses: evaluated_bars
SELECT ticker_id, symbol, sector, fetched_at, volume, avg_volume_20, volume_zscore
FROM evaluated_bars LEFT JOIN tickers USING (ticker_id)
WHERE volume_zscore > 3
