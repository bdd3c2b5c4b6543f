-- uses: offered_spot
SELECT fx_type, fetched_at::DATE AS quote_date, first(price ORDER BY fetched_at, payload_id) AS open_ask,
       max(price) AS high_ask, min(price) AS low_ask, last(price ORDER BY fetched_at, payload_id) AS close_ask,
       count(*) AS n_quotes
FROM (SELECT *, ask::DECIMAL(10, 2) AS price FROM offered_spot)
WHERE price > 0
GROUP BY ALL
