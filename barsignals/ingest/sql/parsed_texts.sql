-- uses: parse_provider_responses
-- Distinct feed rows and response elements, with the value of each text or null.
WITH texts AS (
    SELECT DISTINCT * FROM bar_feed UNION ALL BY NAME FROM parse_provider_responses
), readable AS (
    SELECT *,
           regexp_extract(trim(datetime, ' '), '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?$')
               AS moment,
           [regexp_extract(trim(text, ' '), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
            FOR text IN [open, high, low, close, volume]] AS numbers
    FROM texts
)
SELECT feed_id, response_id, position, symbol, received_at, datetime,
       TRY_CAST(IF(len(moment) = 19, moment || 'Z', moment) AS TIMESTAMPTZ) AS fetched_at,
       TRY_CAST(numbers[1] AS DECIMAL(12, 4)) AS open,
       TRY_CAST(numbers[2] AS DECIMAL(12, 4)) AS high,
       TRY_CAST(numbers[3] AS DECIMAL(12, 4)) AS low,
       TRY_CAST(numbers[4] AS DECIMAL(12, 4)) AS close,
       TRY_CAST(trunc(TRY_CAST(numbers[5] AS DECIMAL(38, 18))) AS BIGINT) AS volume
FROM readable
