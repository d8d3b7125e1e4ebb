SELECT ticker_id, max(fetched_at) AS watermark, count(*) AS stored_bars FROM raw_prices GROUP BY ticker_id
