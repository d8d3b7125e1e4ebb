-- uses: response_bodies
SELECT response_id, symbol,
       CASE WHEN status = 'ok' THEN IF(len(elements) > 0, 'ok', 'empty')
            WHEN status IS DISTINCT FROM 'error' THEN 'malformed'
            WHEN code = 400 THEN 'bad_request'
            WHEN code >= 500 THEN 'server_error'
            ELSE 'provider_error' END AS outcome,
       IF(status = 'error', code, NULL) AS error_code,
       IF(status = 'error', answer ->> '$.message', NULL) AS error_message,
       CAST(len(elements) AS INTEGER) AS bars
FROM (SELECT *, TRY_CAST(answer ->> '$.code' AS INTEGER) AS code FROM response_bodies)
