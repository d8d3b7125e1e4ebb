-- uses: alerts_by_set
SELECT row_number() OVER (ORDER BY fetched_at DESC, ticker_id, alert_type) AS position,
       ticker_id, symbol, fetched_at, alert_type, metric_value, threshold, adj_close
FROM alerts_by_set LEFT JOIN tickers USING (ticker_id)
WHERE bar_set = 'all'
