SELECT id, rule, ticker_id, fetched_at, (adj_close > 0 AND volume IS NOT NULL) IS NOT TRUE AS excluded
FROM raw_prices,
LATERAL (VALUES
    ('null_adj_close', adj_close IS NULL),
    ('null_volume', volume IS NULL),
    ('adj_close_not_positive', adj_close <= 0),
    ('null_price', open + high + low + close IS NULL),
    ('high_below_low', high < low),
    ('close_outside_range', close > high OR close < low),
    ('negative_volume', volume < 0),
    ('ingested_before_bar', ingested_at < fetched_at)
) AS rules (rule, broken)
WHERE broken
