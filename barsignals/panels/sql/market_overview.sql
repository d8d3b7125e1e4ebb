-- uses: fact_prices, fact_indicators
SELECT ticker_id, symbol, company_name, sector, is_active, fetched_at, adj_close, volume, daily_return,
       fact_indicators.* EXCLUDE (ticker_id, fetched_at)
FROM fact_prices JOIN fact_indicators USING (ticker_id, fetched_at) JOIN tickers USING (ticker_id)
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker_id)
