-- uses: delivered_bars, watched_symbols
-- One run after the other, each from the state that the one before it left.
WITH RECURSIVE runs AS MATERIALIZED (
    SELECT run_at, row_number() OVER (ORDER BY run_at) AS run, lag(run_at) OVER (ORDER BY run_at) AS run_before
    FROM range(TIMESTAMPTZ '2026-03-30 00:00:00+00', TIMESTAMPTZ '2026-04-04 00:00:00+00', INTERVAL 1 HOUR)
         AS hours(run_at)
    WHERE EXISTS (FROM market_calendar WHERE run_at BETWEEN open_utc AND close_utc)
), batches AS MATERIALIZED (
    SELECT run, ticker_id, list(DISTINCT fetched_at) AS offered
    FROM delivered_bars SEMI JOIN watched_symbols USING (symbol)
    JOIN runs ON received_at <= run_at AND coalesce(received_at > run_before, true)
    GROUP BY ALL
), states AS (
    SELECT 0::BIGINT AS run, ticker_id, NULL::TIMESTAMPTZ AS watermark_was, 0::BIGINT AS rows_upserted,
           count(id) AS stored_bars, max(fetched_at) AS watermark, max(ingested_at) AS last_ingested_at
    FROM tickers LEFT JOIN raw_prices USING (ticker_id)
    WHERE is_active
    GROUP BY ticker_id
    UNION ALL
    SELECT run, ticker_id, watermark, len(written), stored_bars + len(written), greatest(watermark, list_max(written)),
           greatest(last_ingested_at, IF(len(written) > 0, run_at, NULL))
    FROM (
        SELECT runs.run, run_at, states.* EXCLUDE (run),
               [bar FOR bar IN coalesce(offered, []) IF coalesce(bar > watermark, true)] AS written
        FROM states JOIN runs ON runs.run = states.run + 1
        LEFT JOIN batches ON batches.run = runs.run AND batches.ticker_id = states.ticker_id
    )
)
SELECT run_at, ticker_id, watermark_was, IF(watermark_was IS NULL, 500, 90) AS outputsize, rows_upserted, stored_bars,
       watermark, last_ingested_at,
       CASE WHEN stored_bars = 0 THEN 'never'
            WHEN last_ingested_at < run_at - INTERVAL 24 HOURS THEN 'stale'
            ELSE 'fresh' END AS freshness
FROM states JOIN runs USING (run)
