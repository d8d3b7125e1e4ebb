WITH loads AS (
    SELECT *, count(*) OVER (PARTITION BY account ORDER BY epoch_us(started_at) RANGE 59999999 PRECEDING) AS load
    FROM fetch_calls
)
SELECT account,
       CAST(timezone('UTC', started_at) AS DATE) AS call_date,
       count(*) AS calls,
       max(load) AS peak_per_minute,
       count(*) FILTER (load > 8) AS calls_over_limit,
       count(*) > 800 AS over_daily_limit
FROM loads
GROUP BY ALL
