-- uses: feed_records, match_funds_to_wallets
WITH listed AS (
    SELECT *, record ->> 'fondo' AS fund, try_strptime(request_key, '%Y/%m/%d')::DATE AS price_date
    FROM feed_records
    WHERE feed = 'funds' AND bad_field IS NULL AND regexp_full_match(request_key, '\d{4}/\d\d/\d\d')
),
taken AS (
    SELECT * FROM listed JOIN match_funds_to_wallets USING (fund)
    WHERE fetched_at::DATE - price_date BETWEEN 0 AND 9
    QUALIFY record_index = min(record_index) OVER (PARTITION BY payload_id, wallet)
)
SELECT payload_id, record_index, wallet, fund, price_date,
       TRY_CAST(record ->> 'vcp' AS DECIMAL(18, 6)) AS nav,
       CASE WHEN regexp_full_match(record ->> 'patrimonio', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
             AND TRY_CAST(record ->> 'patrimonio' AS DOUBLE) <> 0
            THEN TRY_CAST(record ->> 'patrimonio' AS DECIMAL(20, 2)) END AS aum,
       record ->> 'horizonte' AS horizon,
       rule_order > min(rule_order) OVER (PARTITION BY payload_id, record_index) AS shadowed
FROM taken
