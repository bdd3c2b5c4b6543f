-- uses: valid_arrivals
SELECT * EXCLUDE (fetched_at) FROM valid_arrivals ANTI JOIN fund_nav USING (fund, price_date)
QUALIFY row_number() OVER (PARTITION BY fund, price_date ORDER BY fetched_at, arrival_id) = 1
