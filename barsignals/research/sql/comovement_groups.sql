-- uses: industry_peer_correlation
WITH RECURSIVE edges (ticker_id, peer) AS MATERIALIZED (
    SELECT unnest([ticker_a, ticker_b]), unnest([ticker_b, ticker_a]) FROM industry_peer_correlation
), reached (origin, ticker_id) AS (
    SELECT ticker_id, ticker_id FROM tickers WHERE is_active
    UNION
    SELECT origin, peer FROM reached JOIN edges USING (ticker_id)
)
SELECT ticker_id, symbol, min(origin) AS group_id, count(*) AS group_size, coalesce(peers, 0) AS links
FROM reached
JOIN tickers USING (ticker_id)
LEFT JOIN (SELECT ticker_id, count(*) AS peers FROM edges GROUP BY ALL) USING (ticker_id)
GROUP BY ALL
