SELECT 'raw' AS layer, 'dim_tickers' AS table_name, count(*) AS row_count, count(*) AS ticker_count
FROM tickers
UNION ALL
SELECT 'raw', 'stg_prices', count(*), count(DISTINCT ticker_id)
FROM raw_prices SEMI JOIN tickers USING (ticker_id)
UNION ALL
SELECT 'raw', 'alert_history', count(*), count(DISTINCT ticker_id)
FROM alert_history SEMI JOIN tickers USING (ticker_id)
UNION ALL
SELECT 'mart', unnest(['fact_prices', 'fact_indicators', 'fact_alerts']), 0, 0
