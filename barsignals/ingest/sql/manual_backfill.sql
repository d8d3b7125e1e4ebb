-- uses: clean_texts, active_watermarks
SELECT ticker_id, fetched_at, response_id, watermark IS NULL AS first_load,
       open, high, low, close, adj_close, volume
FROM clean_texts JOIN backfill_responses USING (response_id, symbol) JOIN active_watermarks USING (symbol)
WHERE coalesce(fetched_at > watermark, true)
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticker_id, fetched_at ORDER BY requested_at DESC, response_id DESC, position DESC
)
