-- uses: returns_by_set
SELECT strftime(timezone('UTC', fetched_at), '%Y_%m') AS month,
       count(*) AS bars,
       count(*) FILTER (old.bar_set IS NULL) AS added,
       count(old.bar_set) FILTER (old.thousandths IS DISTINCT FROM new.thousandths) AS changed,
       added + changed > 0 AS rewritten
FROM (FROM returns_by_set WHERE bar_set = 'all') AS new
LEFT JOIN (FROM returns_by_set WHERE bar_set = 'before_refresh') AS old USING (ticker_id, fetched_at)
GROUP BY month
