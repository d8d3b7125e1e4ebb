-- uses: clean_feed_bars, active_watermarks
SELECT *, coalesce(fetched_at > watermark, true) AS is_new
FROM clean_feed_bars JOIN active_watermarks USING (symbol)
