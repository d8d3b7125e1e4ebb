WITH examined AS (
    SELECT *, min(alert_id) OVER (PARTITION BY ticker_id, alert_type, triggered_at) AS first_id
    FROM alert_history LEFT JOIN tickers USING (ticker_id)
)
SELECT alert_id, test, ticker_id, alert_type, metric_value
FROM examined,
LATERAL (VALUES
    ('accepted_values', alert_type NOT IN ('rsi_overbought', 'rsi_oversold', 'volume_spike', 'bb_upper_breach',
                                           'bb_lower_breach', 'macd_bullish_cross', 'macd_bearish_cross')),
    ('rsi_range', alert_type IN ('rsi_overbought', 'rsi_oversold') AND metric_value NOT BETWEEN 0 AND 100),
    ('unique_key', first_id < alert_id),
    ('relationship', symbol IS NULL)
) AS tests (test, failed)
WHERE failed
