-- uses: returns_by_set
WITH framed AS (
    SELECT bar_set, ticker_id, fetched_at, ingested_at, adj_close, volume,
           list(price) OVER (history ROWS 11 PRECEDING) AS p12,
           list(price) OVER (history ROWS 19 PRECEDING) AS p20,
           list(price) OVER (history ROWS 25 PRECEDING) AS p26,
           list(price) OVER (history ROWS 49 PRECEDING) AS p50,
           list(coalesce(move, 0)) OVER (history ROWS 13 PRECEDING) AS moves,
           list(CAST(volume AS HUGEINT)) OVER (history ROWS 19 PRECEDING) AS volumes,
           list(thousandths) OVER (history ROWS 19 PRECEDING) AS returns
    FROM returns_by_set
    WINDOW history AS (PARTITION BY bar_set, ticker_id ORDER BY fetched_at)
), measured AS (
    -- 26771144400 is the least common multiple of 1 to 26.
    SELECT *,
           list_sum(p12) * (26771144400 // len(p12)) - list_sum(p26) * (26771144400 // len(p26)) AS line,
           list_sum([greatest(m, 0) FOR m IN moves]) AS gains,
           list_sum([abs(m) FOR m IN moves]) AS travel,
           len(p20) * list_sum([p * p FOR p IN p20]) - list_sum(p20) * list_sum(p20) AS scatter,
           sqrt(4 * len(p20) * scatter / nullif(len(p20) - 1, 0)) AS band,
           [v - volume FOR v IN volumes] AS volume_gaps
    FROM framed
), smoothed AS (
    SELECT *, sum(line) OVER recent AS lines, 26771144400 * count(*) OVER recent AS lines_scale
    FROM measured
    WINDOW recent AS (PARTITION BY bar_set, ticker_id ORDER BY fetched_at ROWS 8 PRECEDING)
), rounded AS (
    -- Adding 0e0 turns a negative zero into a plain one.
    SELECT bar_set, ticker_id, fetched_at, ingested_at, adj_close, volume,
           (2 * list_sum(p20) + len(p20)) // (2 * len(p20)) / 1e4 AS sma_20,
           (2 * list_sum(p50) + len(p50)) // (2 * len(p50)) / 1e4 AS sma_50,
           (2 * list_sum(p12) + len(p12)) // (2 * len(p12)) / 1e4 AS ema_12,
           (2 * list_sum(p26) + len(p26)) // (2 * len(p26)) / 1e4 AS ema_26,
           IF(gains = travel, 100, (20000 * gains + travel) // nullif(2 * travel, 0) / 1e2) AS rsi_14,
           sign(line) * ((2 * abs(line) + 26771144400) // (2 * 26771144400)) / 1e4 AS macd_value,
           sign(lines) * ((2 * abs(lines) + lines_scale) // (2 * lines_scale)) / 1e4 AS macd_signal,
           round((list_sum(p20) + band) / len(p20)) / 1e4 AS bb_upper,
           sma_20 AS bb_middle,
           round((list_sum(p20) - band) / len(p20)) / 1e4 + 0e0 AS bb_lower,
           round(-list_avg(volume_gaps) / nullif(list_stddev_samp(volume_gaps), 0), 4) + 0e0 AS volume_zscore,
           round(list_stddev_samp(returns) / 1000, 6) AS volatility_20,
           round(list_avg(volumes), 4) AS avg_volume_20,
           round(macd_value - macd_signal, 4) AS macd_histogram
    FROM smoothed
)
SELECT *, lag(macd_histogram) OVER (PARTITION BY bar_set, ticker_id ORDER BY fetched_at) AS prev_histogram
FROM rounded
