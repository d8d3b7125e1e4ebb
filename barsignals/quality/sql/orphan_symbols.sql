WITH mentions AS (
    SELECT 'bar_feed' AS source, symbol FROM bar_feed
    UNION ALL SELECT 'trades', symbol FROM trades
    UNION ALL SELECT 'fetch_calls', symbol FROM fetch_calls
    UNION ALL SELECT 'backfill_responses', symbol FROM backfill_responses
)
SELECT source, mentions.symbol,
       IF(exact.ticker_id IS NULL, 'unknown', 'inactive') AS reason,
       count(*) AS row_count,
       likely.ticker_id AS likely_ticker_id
FROM mentions
LEFT JOIN tickers AS exact ON exact.symbol = mentions.symbol
LEFT JOIN tickers AS likely ON likely.is_active AND likely.symbol
    = translate(trim(mentions.symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE mentions.symbol IS NOT NULL AND exact.is_active IS NOT TRUE
GROUP BY ALL
