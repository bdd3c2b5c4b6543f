SELECT payload_id, source_id, feed,
       CASE WHEN http_status = 404 THEN 'no_data'
            WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN n IS NULL THEN 'malformed'
            WHEN n = 0 THEN 'empty'
            ELSE 'ok' END AS outcome,
       CASE WHEN http_status < 400 THEN n::INTEGER END AS n_records
FROM (
    SELECT DISTINCT payload_id, source_id, feed, http_status,
           CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY' THEN json_array_length(TRY_CAST(body AS JSON)) END AS n
    FROM payloads
)
