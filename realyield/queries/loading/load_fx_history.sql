-- uses: offered_history
SELECT quote_date, fx_type, bid::DECIMAL(10, 2) AS bid, ask::DECIMAL(10, 2) AS ask,
       ((bid::DOUBLE + ask::DOUBLE) / 2)::VARCHAR::DECIMAL(10, 2) AS mid
FROM (
    SELECT quote_date, fx_type, bid::VARCHAR AS bid, ask::VARCHAR AS ask FROM fx_history
    UNION ALL
    SELECT quote_date, fx_type, bid, ask FROM offered_history ANTI JOIN fx_history USING (quote_date, fx_type)
    QUALIFY row_number() OVER (PARTITION BY quote_date, fx_type ORDER BY fetched_at, payload_id, record_index) = 1
)
