-- uses: day_closes
WITH members AS (
    SELECT DISTINCT watchlist_id, ticker_id
    FROM (SELECT watchlist_id, unnest(string_split(symbols, ',')) AS symbol FROM watchlists) JOIN tickers USING (symbol)
), compounded AS (
    SELECT watchlist_id, trade_date, count(*) AS tickers, avg((earlier + move) / earlier) AS growth,
           product(avg((earlier + move) / earlier)) OVER (PARTITION BY watchlist_id ORDER BY trade_date) AS value
    FROM members JOIN day_closes USING (ticker_id)
    WHERE earlier IS NOT NULL
    GROUP BY watchlist_id, trade_date
)
SELECT *, value / greatest(1, max(value) OVER (PARTITION BY watchlist_id ORDER BY trade_date)) AS share_of_peak
FROM compounded
