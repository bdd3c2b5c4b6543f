-- uses: route_responses
SELECT feed, date_trunc('hour', fetched_at) AS hour_start,
       count(*) FILTER (outcome = 'ok') AS n_ok,
       count(*) FILTER (outcome = 'empty') AS n_empty,
       count(*) FILTER (outcome = 'no_data') AS n_no_data,
       count(*) FILTER (outcome = 'http_error') AS n_http_error,
       count(*) FILTER (outcome = 'malformed') AS n_malformed,
       coalesce(sum(n_records), 0)::BIGINT AS n_records
FROM route_responses JOIN (SELECT DISTINCT payload_id, fetched_at FROM payloads) USING (payload_id)
GROUP BY feed, hour_start
