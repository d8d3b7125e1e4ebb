-- uses: staged_prices, fact_indicators
WITH affected AS (
    SELECT ticker_id, fetched_at, ingested_at >= TIMESTAMPTZ '2026-03-27 00:00:00+00' AS is_new
    FROM staged_prices
    QUALIFY bool_or(is_new) OVER (PARTITION BY ticker_id ORDER BY fetched_at ROWS 49 PRECEDING)
)
SELECT * FROM affected JOIN fact_indicators USING (ticker_id, fetched_at)
