-- uses: usable_trades, fact_indicators
SELECT trade_id, trade.ticker_id, traded_at, price, fetched_at AS bar_at, rsi_14, bb_upper, bb_lower,
       CASE WHEN bb_upper IS NULL THEN NULL
            WHEN price > bb_upper THEN 'above'
            WHEN price < bb_lower THEN 'below'
            ELSE 'inside' END AS band_side
FROM (FROM usable_trades JOIN tickers USING (symbol)) AS trade
ASOF LEFT JOIN fact_indicators AS bar
    ON bar.ticker_id = trade.ticker_id AND traded_at - INTERVAL 1 HOUR >= fetched_at
