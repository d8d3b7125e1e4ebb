-- uses: fact_indicators
WITH candidates (alert_type, threshold) AS (
    SELECT 'rsi_overbought', CAST(unnest([60, 65, 70, 75, 80, 85, 90]) AS DOUBLE)
    UNION ALL SELECT 'rsi_oversold', unnest([10, 15, 20, 25, 30, 35, 40])
    UNION ALL SELECT 'volume_spike', unnest([2, 2.5, 3, 3.5, 4])
), tested AS (
    SELECT alert_type, threshold, ticker_id,
           CASE alert_type WHEN 'rsi_overbought' THEN rsi_14 > threshold
                           WHEN 'rsi_oversold' THEN rsi_14 < threshold
                           ELSE volume_zscore > threshold END AS passes,
           lag(passes) OVER (PARTITION BY alert_type, threshold, ticker_id ORDER BY fetched_at) AS passed
    FROM candidates LEFT JOIN fact_indicators ON true
)
SELECT alert_type, threshold,
       count(*) FILTER (passes) AS alerts,
       count(DISTINCT ticker_id) FILTER (passes) AS tickers,
       count(*) FILTER (passes AND passed IS NOT TRUE) AS onsets
FROM tested
GROUP BY ALL
