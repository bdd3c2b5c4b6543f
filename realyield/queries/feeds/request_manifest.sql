-- uses: route_responses
WITH expected AS (
    SELECT *, unnest(CASE feed
        WHEN 'funds' THEN [strftime(run_date - back::INTEGER, '%Y/%m/%d') FOR back IN range(10)]
        ELSE ['oficial', 'blue', 'bolsa', 'contadoconliqui', 'mayorista', 'cripto', 'tarjeta'] END) AS request_key
    FROM (SELECT DISTINCT source_id, feed, fetched_at::DATE AS run_date FROM payloads WHERE feed IN ('funds', 'fx_history'))
),
answers AS (
    SELECT DISTINCT payload_id, source_id, feed, fetched_at::DATE AS run_date, request_key, fetched_at, outcome AS answer
    FROM payloads JOIN route_responses USING (payload_id, source_id, feed)
)
SELECT source_id, feed, run_date, request_key, count(payload_id) AS n_responses,
       coalesce(last(answer ORDER BY fetched_at, payload_id), 'missing') AS outcome,
       outcome IN ('missing', 'http_error', 'malformed') AS needs_retry
FROM expected LEFT JOIN answers USING (source_id, feed, run_date, request_key)
GROUP BY source_id, feed, run_date, request_key
