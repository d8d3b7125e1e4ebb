-- uses: usable_trades
SELECT ticker_id,
       timezone('UTC', time_bucket(INTERVAL 15 MINUTES, timezone('UTC', traded_at))) AS fetched_at,
       last(price ORDER BY traded_at, trade_id) AS adj_close,
       CAST(sum(shares) AS BIGINT) AS volume
FROM usable_trades JOIN tickers USING (symbol)
WHERE is_active AND isodow(local_at) <= 5
  AND CAST(local_at AS TIME) >= TIME '09:30:00' AND CAST(local_at AS TIME) < TIME '16:00:00'
GROUP BY ALL
