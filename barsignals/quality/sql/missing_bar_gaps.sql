-- uses: staged_prices, calendar_slots
WITH expected AS (
    SELECT ticker_id, slot, slot_start, row_number() OVER (PARTITION BY ticker_id ORDER BY slot DESC) AS age
    FROM (SELECT ticker_id, min(fetched_at) AS oldest, max(fetched_at) AS newest FROM staged_prices GROUP BY ALL)
    JOIN calendar_slots ON slot_start BETWEEN oldest AND newest
), filled AS (
    SELECT ticker_id, slot
    FROM staged_prices JOIN calendar_slots ON fetched_at >= slot_start AND fetched_at < slot_end
), missing AS (
    SELECT *, slot - row_number() OVER (PARTITION BY ticker_id ORDER BY slot) AS run
    FROM expected ANTI JOIN filled USING (ticker_id, slot)
)
SELECT ticker_id, min(slot_start) AS gap_start, max(slot_start) AS gap_end, count(*) AS missing_bars,
       max(age) <= 90 AS recoverable
FROM missing
GROUP BY ticker_id, run
