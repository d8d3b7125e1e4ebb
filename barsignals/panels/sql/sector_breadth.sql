-- uses: closing_bars
SELECT trade_date, level, name AS sector,
       count(*) AS tickers,
       count(*) FILTER (adj_close > sma_50) AS above_sma_50,
       count(*) FILTER (rsi_14 > 70) AS overbought,
       count(*) FILTER (rsi_14 < 30) AS oversold,
       avg(rsi_14) AS mean_rsi
FROM (
    SELECT 'sector' AS level, coalesce(sector, 'Unknown') AS name, * FROM closing_bars
    UNION ALL
    SELECT 'market', 'All', * FROM closing_bars
)
GROUP BY trade_date, level, name
