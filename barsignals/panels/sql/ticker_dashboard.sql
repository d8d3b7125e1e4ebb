-- uses: alerts_by_set
WITH raised AS (
    SELECT bar_set, ticker_id, fetched_at, string_agg(alert_type, ',' ORDER BY alert_type) AS listed
    FROM alerts_by_set
    GROUP BY ALL
)
SELECT ticker_id, symbol, fetched_at, row_number() OVER (PARTITION BY ticker_id ORDER BY fetched_at DESC) AS recency,
       open, high, low, close, bars.adj_close, bars.volume, thousandths / 1e3 AS daily_return,
       sma_20, sma_50, ema_12, ema_26, rsi_14, macd_value, macd_signal, bb_upper, bb_middle, bb_lower,
       volume_zscore, volatility_20, coalesce(listed, '') AS alerts
FROM returns_by_set AS bars
JOIN indicators_by_set USING (bar_set, ticker_id, fetched_at)
LEFT JOIN raised USING (bar_set, ticker_id, fetched_at)
JOIN tickers USING (ticker_id)
WHERE bar_set = 'after_ingest'
  AND symbol IN (SELECT unnest(string_split(symbols, ',')) FROM watchlists)
  AND fetched_at >= TIMESTAMPTZ '2026-03-23 00:00:00+00' AND fetched_at < TIMESTAMPTZ '2026-04-03 00:00:00+00'
