-- uses: feed_records
SELECT fetched_at, payload_id, record_index, TRY_CAST(record ->> 'fecha' AS DATE) AS figure_date,
       TRY_CAST(record ->> 'valor' AS DECIMAL(10, 2)) AS monthly_pct
FROM feed_records
WHERE feed = 'inflation' AND bad_field IS NULL AND figure_date::TIMESTAMP >= fetched_at - INTERVAL 365 DAY
