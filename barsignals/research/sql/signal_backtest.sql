-- uses: staged_prices, fact_alerts
WITH strategies(strategy, entry_type, exit_type) AS (
    VALUES ('rsi', 'rsi_oversold', 'rsi_overbought'),
           ('bands', 'bb_lower_breach', 'bb_upper_breach'),
           ('macd', 'macd_bullish_cross', 'macd_bearish_cross')
), successors AS (
    SELECT ticker_id, fetched_at, lead(fetched_at) OVER (PARTITION BY ticker_id ORDER BY fetched_at) AS executed_at
    FROM staged_prices
), executed AS (
    SELECT ticker_id, strategy, executed_at, alert_type = entry_type AS opens
    FROM fact_alerts JOIN successors USING (ticker_id, fetched_at)
    JOIN strategies ON alert_type IN (entry_type, exit_type)
    WHERE executed_at IS NOT NULL
    QUALIFY opens != lag(opens, 1, false) OVER (PARTITION BY ticker_id, strategy ORDER BY executed_at)
), opened AS (
    SELECT ticker_id, strategy, executed_at AS entered_at,
           lead(executed_at) OVER (PARTITION BY ticker_id, strategy ORDER BY executed_at) AS closed_at
    FROM executed
    QUALIFY opens
), held AS (
    SELECT *, max(adj_close) OVER (PARTITION BY ticker_id, strategy, entered_at ORDER BY fetched_at) AS peak
    FROM opened JOIN staged_prices USING (ticker_id)
    WHERE fetched_at BETWEEN entered_at AND coalesce(closed_at, fetched_at)
)
SELECT ticker_id, strategy, entered_at, arg_min(adj_close, fetched_at) AS entry_price,
       max(fetched_at) AS exited_at, arg_max(adj_close, fetched_at) AS exit_price,
       closed_at IS NULL AS ongoing, count(*) - 1 AS bars_held,
       exit_price / entry_price - 1 AS position_return, max((peak - adj_close) / peak) AS max_drawdown
FROM held
GROUP BY ticker_id, strategy, entered_at, closed_at
