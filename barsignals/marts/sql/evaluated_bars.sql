-- uses: indicators_by_set
SELECT * EXCLUDE (bar_set) FROM indicators_by_set WHERE bar_set = 'all'
