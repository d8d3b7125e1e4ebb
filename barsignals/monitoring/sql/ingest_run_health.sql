SELECT run_at, run_kind, account,
       count(DISTINCT symbol) AS tasks,
       count(*) AS calls,
       count(DISTINCT symbol) FILTER (attempt > 1) AS retried_tasks,
       tasks - count(DISTINCT symbol) FILTER (finished_at IS NOT NULL AND error IS NULL) AS failed_tasks,
       count(*) FILTER (error.code = 429) AS rate_limited_calls,
       count(*) - count(finished_at) AS unfinished_calls,
       max(finished_at) AS last_finished_at,
       failed_tasks = 0 AS transform_ready
FROM fetch_calls
GROUP BY run_at, run_kind, account
