-- uses: usable_trades, calendar_slots
SELECT ticker_id,
       slot_start AS fetched_at,
       slot_end AS bar_end,
       first(price ORDER BY traded_at, trade_id) AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY traded_at, trade_id) AS close,
       last(price ORDER BY traded_at, trade_id) AS adj_close,
       CAST(sum(shares) AS BIGINT) AS volume
FROM usable_trades
JOIN tickers USING (symbol)
JOIN calendar_slots ON traded_at >= slot_start AND traded_at < slot_end
WHERE is_active
GROUP BY ALL
