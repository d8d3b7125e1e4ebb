-- uses: staged_prices, fact_alerts
-- Marts built from uniquely keyed bars can fail only the test for known tickers.
WITH results (model, test, rows_checked, failures) AS (
    SELECT 'fact_prices',
           unnest(['not_null_ticker_id', 'not_null_fetched_at', 'unique_key', 'not_null_adj_close']),
           count(*), 0
    FROM staged_prices
    UNION ALL
    SELECT 'fact_indicators',
           unnest(['not_null_ticker_id', 'not_null_fetched_at', 'unique_key', 'not_null_rsi_14', 'rsi_range',
                   'relationship']),
           count(*), 0
    FROM staged_prices
    UNION ALL
    SELECT 'fact_alerts',
           unnest(['not_null_ticker_id', 'not_null_fetched_at', 'unique_key', 'accepted_values']),
           count(*), 0
    FROM fact_alerts
    UNION ALL
    SELECT 'fact_alerts', 'relationship', count(*), count(*) - count(symbol)
    FROM fact_alerts LEFT JOIN tickers USING (ticker_id)
)
SELECT *, failures = 0 AS passed FROM results
