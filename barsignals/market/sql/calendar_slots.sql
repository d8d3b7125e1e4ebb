SELECT row_number() OVER (ORDER BY slot_start) AS slot,
       slot_start,
       least(slot_start + INTERVAL 1 HOUR, close_utc) AS slot_end
FROM (SELECT close_utc, unnest(range(open_utc, close_utc, INTERVAL 1 HOUR)) AS slot_start FROM market_calendar)
