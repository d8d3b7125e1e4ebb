-- uses: alerts_by_set, cycle_bars
SELECT ticker_id, symbol, fetched_at, alert_type, metric_value, threshold
FROM alerts_by_set SEMI JOIN cycle_bars USING (ticker_id, fetched_at) JOIN tickers USING (ticker_id)
WHERE bar_set = 'after_cycle'
