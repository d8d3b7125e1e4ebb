-- uses: latest_deliveries
SELECT ticker_id, fetched_at,
       CASE WHEN id IS NULL THEN 'missing' WHEN fetched_at < watermark THEN 'revised' ELSE 'forming' END
           AS finding,
       kept.close AS stored_close, sent.close AS feed_close,
       kept.volume AS stored_volume, sent.volume AS feed_volume
FROM latest_deliveries AS sent LEFT JOIN raw_prices AS kept USING (ticker_id, fetched_at)
WHERE NOT is_new
  AND (kept.open = sent.open AND kept.high = sent.high AND kept.low = sent.low
       AND kept.close = sent.close AND kept.volume = sent.volume) IS NOT TRUE
