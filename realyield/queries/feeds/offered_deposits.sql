-- uses: feed_records
SELECT fetched_at, payload_id, record_index,
       CASE WHEN json_exists(record, '$.entidad') THEN record ->> 'entidad' ELSE 'Desconocido' END AS bank,
       fetched_at::DATE AS rate_date,
       TRY_CAST(coalesce(record ->> 'tnaClientes', '0') AS DECIMAL(10, 4)) AS client_rate,
       TRY_CAST(coalesce(record ->> 'tnaNoClientes', '0') AS DECIMAL(10, 4)) AS non_client_rate
FROM feed_records
WHERE feed = 'deposits' AND bad_field IS NULL
