-- uses: day_closes
WITH returns AS (
    SELECT ticker_id, industry, trade_date, move / earlier AS change
    FROM day_closes JOIN tickers USING (ticker_id)
    WHERE is_active AND earlier IS NOT NULL
)
SELECT a.ticker_id AS ticker_a, b.ticker_id AS ticker_b, industry,
       count(*) AS days,
       round(corr(a.change, b.change), 4) AS correlation
FROM returns AS a JOIN returns AS b USING (industry, trade_date)
WHERE a.ticker_id < b.ticker_id
GROUP BY ALL
HAVING days >= 15 AND correlation >= 0.8 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
