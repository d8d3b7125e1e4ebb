-- uses: usable_trades
SELECT symbol,
       timezone('UTC', date_trunc('hour', timezone('UTC', traded_at))) AS fetched_at,
       first(price ORDER BY traded_at, trade_id) AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY traded_at, trade_id) AS close,
       CAST(sum(shares) AS BIGINT) AS volume,
       count(*) AS trades
FROM usable_trades
GROUP BY ALL
