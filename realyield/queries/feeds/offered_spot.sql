-- uses: feed_records
SELECT source_id, fetched_at, payload_id, record ->> 'nombre' AS fx_type, record ->> 'compra' AS bid, record ->> 'venta' AS ask
FROM feed_records
WHERE feed = 'fx_spot' AND bad_field IS NULL
QUALIFY record_index = max(record_index) OVER (PARTITION BY payload_id, fx_type)
