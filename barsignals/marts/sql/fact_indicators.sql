-- uses: evaluated_bars
SELECT * EXCLUDE (ingested_at, adj_close, volume, avg_volume_20, macd_histogram, prev_histogram)
FROM evaluated_bars
