-- uses: valid_arrivals
SELECT * FROM valid_arrivals
WHERE fetched_at::DATE - price_date BETWEEN 0 AND 9
QUALIFY row_number() OVER (PARTITION BY fund, price_date ORDER BY fetched_at, arrival_id) = 1
