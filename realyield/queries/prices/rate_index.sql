-- uses: annualized_yield
WITH daily AS (
    SELECT wallet, price_date, avg(coalesce(annual_pct, 0)) AS pct, min(price_date) OVER (PARTITION BY wallet) AS first_date
    FROM annualized_yield WHERE wallet IS NOT NULL GROUP BY wallet, price_date
)
SELECT wallet, price_date,
       100 * product(CASE WHEN price_date = first_date THEN 1 ELSE 1 + pct / 100 / 365 END)
             OVER (PARTITION BY wallet ORDER BY price_date) AS level
FROM daily
