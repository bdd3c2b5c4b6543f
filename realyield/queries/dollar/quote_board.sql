SELECT source_id,
       row_number() OVER (
           PARTITION BY source_id
           ORDER BY list_position(['Oficial', 'Blue', 'MEP', 'CCL', 'Cripto'], fx_type) NULLS LAST, fx_type, loaded_at, bid, ask
       )::INTEGER AS place,
       fx_type, loaded_at, bid, ask, ((bid::DOUBLE + ask::DOUBLE) / 2)::VARCHAR::DECIMAL(10, 2) AS mid,
       (ask - bid)::DECIMAL(11, 2) AS spread,
       round_even(((ask - bid) * 100)::BIGINT * 10000 / nullif((bid * 100)::BIGINT, 0), 0) / 100 AS spread_pct
FROM fx_spot
