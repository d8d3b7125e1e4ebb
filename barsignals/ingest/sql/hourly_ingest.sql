-- uses: watched_symbols, active_watermarks, clean_feed_bars, latest_deliveries
WITH dropped AS (
    SELECT symbol, count(DISTINCT feed_id) AS dropped
    FROM bar_feed ANTI JOIN clean_feed_bars USING (feed_id)
    GROUP BY ALL
), written AS (
    SELECT symbol, count(*) AS written, max(fetched_at) AS new_high_ts
    FROM latest_deliveries
    WHERE is_new
    GROUP BY ALL
)
SELECT symbol, ticker_id,
       IF(ticker_id IS NULL, 'failed', 'success') AS status,
       watermark AS watermark_was,
       IF(ticker_id IS NULL, 0, coalesce(dropped, 0)) AS rows_dropped,
       coalesce(written, 0) AS rows_upserted,
       new_high_ts
FROM watched_symbols
LEFT JOIN active_watermarks USING (symbol)
LEFT JOIN dropped USING (symbol)
LEFT JOIN written USING (symbol)
