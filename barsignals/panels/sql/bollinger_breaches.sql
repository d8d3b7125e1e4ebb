-- uses: evaluated_bars
SELECT ticker_id, fetched_at, IF(adj_close > bb_upper, 'upper', 'lower') AS side,
       adj_close, bb_upper, bb_middle, bb_lower,
       round(bb_upper - bb_lower, 4) AS band_width,
       round(IF(side = 'upper', adj_close - bb_upper, bb_lower - adj_close), 4) AS excess
FROM evaluated_bars
WHERE adj_close NOT BETWEEN bb_lower AND bb_upper
