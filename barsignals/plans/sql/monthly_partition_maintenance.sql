-- uses: staged_prices
WITH months AS (
    SELECT CAST(date_trunc('month', timezone('UTC', fetched_at)) AS DATE) AS from_date, ticker_id
    FROM staged_prices
    UNION ALL
    SELECT unnest([DATE '2026-03-01', DATE '2026-04-01', DATE '2026-05-01']), NULL
)
SELECT strftime(from_date, 'fact_prices_%Y_%m') AS partition_name,
       from_date,
       last_day(from_date) + 1 AS to_date,
       count(ticker_id) AS bars,
       count(DISTINCT ticker_id) AS tickers,
       IF(bars > 0, 'keep', 'create') AS action
FROM months
GROUP BY from_date
