SELECT call_id,
       strftime(local_at, '%Y-%m-%d %H:%M:%S') AS local_time,
       isodow(local_at) <= 5 AND right(local_time, 8) BETWEEN '09:30:00' AND '16:00:00' AS open_by_clock,
       coalesce(run_at BETWEEN open_utc AND close_utc, false) AS open_by_calendar
FROM (SELECT *, timezone('America/New_York', run_at) AS local_at FROM fetch_calls)
LEFT JOIN market_calendar ON session_date = CAST(local_at AS DATE)
