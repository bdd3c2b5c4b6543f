-- uses: route_responses
-- Every array element of a usable response, with the first field that fails its check.
WITH elements AS (
    SELECT payload_id, source_id, feed, request_key, fetched_at,
           unnest(range(n_records))::INTEGER AS record_index,
           unnest(json_extract(TRY_CAST(body AS JSON), '$[*]')) AS record
    FROM (SELECT DISTINCT * FROM payloads) JOIN route_responses USING (payload_id, source_id, feed)
    WHERE outcome = 'ok'
),
fields (feed, position, field, rule, size, optional) AS (VALUES
    ('funds', 1, 'fondo', 'text', 200, false),
    ('funds', 2, 'vcp', 'price', NULL, false),
    ('funds', 3, 'horizonte', 'text', 20, true),
    ('fx_history', 1, 'request_key', 'key', 50, false),
    ('fx_history', 2, 'fecha', 'date', NULL, false),
    ('fx_history', 3, 'compra', 'cents', NULL, false),
    ('fx_history', 4, 'venta', 'cents', NULL, false),
    ('fx_spot', 1, 'nombre', 'text', 50, false),
    ('fx_spot', 2, 'compra', 'cents', NULL, false),
    ('fx_spot', 3, 'venta', 'cents', NULL, false),
    ('inflation', 1, 'fecha', 'date', NULL, false),
    ('inflation', 2, 'valor', 'cents', NULL, false),
    ('deposits', 1, 'entidad', 'text', 150, true),
    ('deposits', 2, 'tnaClientes', 'rate', NULL, true),
    ('deposits', 3, 'tnaNoClientes', 'rate', NULL, true)
),
checks AS (
    SELECT *, json_extract_string(record, '$.' || field) AS text,
           CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN text END AS number,
           (optional AND text IS NULL) OR CASE rule
               WHEN 'key' THEN length(request_key) <= size
               WHEN 'text' THEN json_type(record, '$.' || field) = 'VARCHAR' AND length(text) <= size
               WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND year(TRY_CAST(text AS DATE)) > 0
               WHEN 'price' THEN TRY_CAST(number AS DECIMAL(18, 6)) > 0
               WHEN 'cents' THEN TRY_CAST(number AS DECIMAL(10, 2)) IS NOT NULL
               WHEN 'rate' THEN TRY_CAST(number AS DECIMAL(10, 4)) IS NOT NULL
           END AS passes
    FROM elements JOIN fields USING (feed)
)
SELECT payload_id, source_id, feed, request_key, fetched_at, record_index, record,
       CASE WHEN json_type(record) <> 'OBJECT' THEN 'record'
            ELSE arg_min(field, position) FILTER (passes IS NOT TRUE) END AS bad_field
FROM checks
GROUP BY payload_id, source_id, feed, request_key, fetched_at, record_index, record
