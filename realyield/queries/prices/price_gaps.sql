WITH priced AS (SELECT DISTINCT fund, price_date FROM fund_nav WHERE nav > 0),
days AS (SELECT price_date, row_number() OVER (ORDER BY price_date) AS day_no FROM priced GROUP BY price_date),
missing AS (
    SELECT fund, price_date, day_no - row_number() OVER (PARTITION BY fund ORDER BY day_no) AS run
    FROM (SELECT fund, min(price_date) AS first_date FROM priced GROUP BY fund)
    JOIN days ON price_date > first_date
    ANTI JOIN priced USING (fund, price_date)
)
SELECT fund, min(price_date) AS gap_start, max(price_date) AS gap_end, count(*) AS n_days,
       max(price_date) = (SELECT max(price_date) FROM days) AS ongoing
FROM missing
GROUP BY fund, run
