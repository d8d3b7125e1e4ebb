SELECT response_id, symbol, requested_at,
       IF(json_valid(body), body, NULL) AS answer,
       IF(json_type(answer) = 'OBJECT', answer ->> '$.status', NULL) AS status,
       IF(status = 'ok' AND json_type(answer, '$.values') = 'ARRAY', answer -> '$.values[*]', []) AS elements
FROM backfill_responses
