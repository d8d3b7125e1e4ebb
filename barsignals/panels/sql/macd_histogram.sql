-- uses: evaluated_bars
SELECT ticker_id, fetched_at, macd_value, macd_signal, macd_histogram, prev_histogram FROM evaluated_bars
