SELECT alert_id, ticker_id, symbol, alert_type, triggered_at, metric_value, threshold, true AS notified,
       IF(logged.notified, notified_at, TIMESTAMPTZ '2026-03-28 00:00:00+00') AS notified_at,
       CASE WHEN logged.notified THEN 'earlier'
            WHEN alert_id = min(alert_id) OVER same AND NOT bool_or(logged.notified) OVER same THEN 'sent'
            ELSE 'duplicate' END AS outcome
FROM alert_history AS logged LEFT JOIN tickers USING (ticker_id)
WINDOW same AS (PARTITION BY ticker_id, alert_type, triggered_at)
