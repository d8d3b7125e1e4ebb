-- uses: active_watermarks, calendar_slots
SELECT ticker_id, symbol, watermark, stored_bars,
       IF(watermark IS NULL, 500, 90) AS outputsize,
       IF(watermark IS NULL, NULL, count(slot)) AS bars_due,
       IF(watermark IS NULL, NULL, greatest(count(slot) - 90, 0)) AS bars_lost
FROM active_watermarks
LEFT JOIN calendar_slots ON slot_start > watermark AND slot_start <= TIMESTAMPTZ '2026-03-30 14:00:00+00'
GROUP BY ticker_id, symbol, watermark, stored_bars
