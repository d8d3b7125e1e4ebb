-- uses: usable_trades, staged_prices
SELECT bar.ticker_id, fetched_at, volume AS bar_volume,
       count(*) AS trades,
       CAST(sum(shares) AS BIGINT) AS shares,
       sum(CAST(price AS DOUBLE) * shares) / sum(shares) AS vwap,
       count(*) FILTER (price > high OR price < low) AS outside
FROM (FROM usable_trades JOIN tickers USING (symbol)) AS trade
ASOF JOIN staged_prices AS bar ON bar.ticker_id = trade.ticker_id AND traded_at >= fetched_at
WHERE traded_at < fetched_at + INTERVAL 1 HOUR
GROUP BY ALL
