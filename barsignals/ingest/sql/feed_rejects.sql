-- uses: parsed_texts
SELECT feed_id, symbol, datetime,
       CASE WHEN symbol IS NULL THEN 'no_symbol'
            WHEN ticker_id IS NULL THEN 'unknown_symbol'
            WHEN NOT is_active THEN 'inactive_symbol'
            WHEN fetched_at IS NULL THEN 'bad_time'
            WHEN open + high + low + close IS NULL THEN 'bad_price' END AS reason,
       concat_ws(',', IF(fetched_at IS NULL, 'datetime', NULL), IF(open IS NULL, 'open', NULL),
                 IF(high IS NULL, 'high', NULL), IF(low IS NULL, 'low', NULL),
                 IF(close IS NULL, 'close', NULL)) AS bad_columns
FROM parsed_texts LEFT JOIN tickers USING (symbol)
WHERE feed_id IS NOT NULL AND reason IS NOT NULL
