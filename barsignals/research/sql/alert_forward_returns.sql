-- uses: staged_prices, fact_alerts
WITH outcomes AS (
    SELECT ticker_id, fetched_at, horizon, adj_close,
           lead(adj_close, horizon) OVER (PARTITION BY ticker_id, horizon ORDER BY fetched_at) AS later
    FROM (SELECT *, unnest([1, 7, 35]) AS horizon FROM staged_prices)
), signals AS (
    SELECT ticker_id, fetched_at, alert_type AS signal FROM fact_alerts
    UNION ALL
    SELECT ticker_id, fetched_at, 'all_bars' FROM staged_prices
)
SELECT signal, horizon,
       count(*) AS cases,
       count(*) FILTER (later > adj_close) AS rises,
       count(*) FILTER (later < adj_close) AS falls,
       avg(CAST(later - adj_close AS DOUBLE) / adj_close) AS mean_return
FROM signals JOIN outcomes USING (ticker_id, fetched_at)
WHERE later IS NOT NULL
GROUP BY ALL
