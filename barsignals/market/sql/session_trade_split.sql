-- uses: usable_trades
SELECT symbol,
       CAST(local_at AS DATE) AS trade_date,
       CASE WHEN session_date IS NULL THEN 'closed'
            WHEN traded_at < open_utc THEN 'pre'
            WHEN traded_at > close_utc THEN 'post'
            ELSE 'regular' END AS phase,
       count(*) AS trades,
       CAST(sum(shares) AS BIGINT) AS shares,
       min(traded_at) AS first_at,
       max(traded_at) AS last_at
FROM usable_trades LEFT JOIN market_calendar ON session_date = CAST(local_at AS DATE)
GROUP BY ALL
