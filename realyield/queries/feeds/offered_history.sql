-- uses: feed_records
SELECT fetched_at, payload_id, record_index, TRY_CAST(record ->> 'fecha' AS DATE) AS quote_date,
       CASE request_key WHEN 'contadoconliqui' THEN 'Contado con liquidación'
            ELSE upper(request_key[1]) || lower(request_key[2:]) END AS fx_type,
       record ->> 'compra' AS bid, record ->> 'venta' AS ask
FROM feed_records
WHERE feed = 'fx_history' AND bad_field IS NULL AND year(quote_date) = year(fetched_at)
