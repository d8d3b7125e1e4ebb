-- uses: latest_deliveries
SELECT ticker_id, fetched_at,
       CAST(row_number() OVER (PARTITION BY ticker_id ORDER BY fetched_at DESC) AS INTEGER) AS recency,
       IF(watermark IS NULL, 500, 90) AS depth,
       close, volume
FROM latest_deliveries
QUALIFY recency <= depth
