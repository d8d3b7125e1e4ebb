-- uses: staged_prices
-- Each ticker's last valid price of a UTC date; earlier and move count ten-thousandths.
SELECT *,
       CAST(10000 * lag(adj_close) OVER (PARTITION BY ticker_id ORDER BY trade_date) AS HUGEINT) AS earlier,
       CAST(10000 * adj_close AS HUGEINT) - earlier AS move
FROM (
    SELECT ticker_id,
           CAST(timezone('UTC', fetched_at) AS DATE) AS trade_date,
           last(adj_close ORDER BY fetched_at) AS adj_close
    FROM staged_prices
    GROUP BY ALL
)
