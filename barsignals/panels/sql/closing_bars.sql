-- uses: evaluated_bars
SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS trade_date
FROM evaluated_bars JOIN tickers USING (ticker_id)
WHERE is_active
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker_id, trade_date)
