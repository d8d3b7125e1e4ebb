-- uses: fact_prices
SELECT ticker_id, fetched_at, strftime(timezone('UTC', fetched_at), '%Y_%m') AS month,
       * EXCLUDE (ticker_id, fetched_at)
FROM fact_prices
WHERE fetched_at >= TIMESTAMPTZ '2026-02-16 00:00:00+00' AND fetched_at < TIMESTAMPTZ '2026-03-10 00:00:00+00'
