-- uses: fact_alerts
WITH RECURSIVE raised AS MATERIALIZED (FROM fact_alerts),
sent AS (
    SELECT ticker_id, alert_type, min(fetched_at) AS sent_at, 1 AS sequence FROM raised GROUP BY 1, 2
    UNION ALL
    SELECT ticker_id, alert_type, min(fetched_at), sequence + 1
    FROM sent JOIN raised USING (ticker_id, alert_type)
    WHERE fetched_at >= sent_at + INTERVAL 24 HOURS
    GROUP BY ticker_id, alert_type, sequence
)
SELECT sent.ticker_id, sent.alert_type, sent_at AS fetched_at, sequence,
       first(metric_value ORDER BY raised.fetched_at) AS metric_value,
       count(*) - 1 AS suppressed
FROM raised ASOF JOIN sent
    ON sent.ticker_id = raised.ticker_id AND sent.alert_type = raised.alert_type AND raised.fetched_at >= sent_at
GROUP BY 1, 2, 3, 4
