-- uses: alerts_by_set
WITH old AS (FROM alerts_by_set WHERE bar_set = 'before_refresh'),
new AS (FROM alerts_by_set WHERE bar_set = 'all' AND ingested_at < TIMESTAMPTZ '2026-03-27 00:00:00+00')
SELECT ticker_id, fetched_at, alert_type,
       CASE WHEN old.bar_set IS NULL THEN 'raised'
            WHEN new.bar_set IS NULL THEN 'retracted'
            ELSE 'changed' END AS change,
       old.metric_value AS old_metric,
       new.metric_value AS new_metric
FROM old FULL JOIN new USING (ticker_id, fetched_at, alert_type)
WHERE change != 'changed' OR old_metric IS DISTINCT FROM new_metric
