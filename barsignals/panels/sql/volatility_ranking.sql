-- uses: closing_bars
SELECT ticker_id, trade_date, sector, volatility_20,
       CAST(rank() OVER (PARTITION BY trade_date, sector ORDER BY volatility_20 DESC) AS INTEGER) AS risk_rank,
       count(*) OVER (PARTITION BY trade_date, sector) AS peers
FROM closing_bars
WHERE volatility_20 IS NOT NULL
