-- uses: offered_spot
SELECT source_id, fx_type, loaded_at, bid::DECIMAL(10, 2) AS bid, ask::DECIMAL(10, 2) AS ask,
       ((bid::DOUBLE + ask::DOUBLE) / 2)::VARCHAR::DECIMAL(10, 2) AS mid
FROM (
    SELECT source_id, fx_type, loaded_at, bid::VARCHAR AS bid, ask::VARCHAR AS ask
    FROM fx_spot ANTI JOIN offered_spot USING (source_id)
    UNION ALL
    SELECT source_id, fx_type, fetched_at, bid, ask FROM offered_spot
    QUALIFY rank() OVER (PARTITION BY source_id ORDER BY fetched_at DESC, payload_id DESC) = 1
)
