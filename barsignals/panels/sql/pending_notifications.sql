SELECT alert_id, ticker_id, symbol, alert_type, triggered_at, metric_value,
       row_number() OVER (PARTITION BY ticker_id ORDER BY triggered_at DESC, alert_id DESC) AS position,
       count(*) OVER (PARTITION BY ticker_id) AS backlog
FROM alert_history LEFT JOIN tickers USING (ticker_id)
WHERE NOT notified
