WITH offered AS (
    SELECT * FROM ticker_listings ANTI JOIN tickers USING (symbol)
    WHERE length(symbol) <= 10 AND length(company_name) <= 255 AND length(exchange) <= 20
      AND coalesce(length(sector), 0) <= 100 AND coalesce(length(industry), 0) <= 100
    QUALIFY listing_id = min(listing_id) OVER (PARTITION BY symbol)
)
SELECT symbol, * EXCLUDE (symbol, created_at), false AS inserted FROM tickers
UNION ALL
SELECT symbol, (SELECT coalesce(max(ticker_id), 0) FROM tickers) + row_number() OVER (ORDER BY listing_id),
       company_name, exchange, sector, industry, NULL, true, true
FROM offered
