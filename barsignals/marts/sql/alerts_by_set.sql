-- uses: indicators_by_set
SELECT bar_set, ticker_id, fetched_at, ingested_at, adj_close, alert_type,
       CAST(metric AS DOUBLE) AS metric_value, CAST(threshold AS DOUBLE) AS threshold
FROM indicators_by_set,
LATERAL (VALUES
    ('rsi_overbought', rsi_14 > 70, rsi_14, 70),
    ('rsi_oversold', rsi_14 < 30, rsi_14, 30),
    ('volume_spike', volume_zscore > 3, volume_zscore, 3),
    ('bb_upper_breach', adj_close > bb_upper, NULL, NULL),
    ('bb_lower_breach', adj_close < bb_lower, NULL, NULL),
    ('macd_bullish_cross', prev_histogram < 0 AND macd_histogram > 0, macd_histogram, 0),
    ('macd_bearish_cross', prev_histogram > 0 AND macd_histogram < 0, macd_histogram, 0)
) AS rules (alert_type, met, metric, threshold)
WHERE met
