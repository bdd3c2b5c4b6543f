WITH days AS (
    SELECT wallet, min(price_date) AS first_date,
           unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS index_date
    FROM fund_nav WHERE wallet IS NOT NULL GROUP BY wallet
),
charged AS (
    SELECT wallet, index_date, coalesce((
        SELECT last(monthly_pct ORDER BY figure_date, monthly_pct) FROM inflation
        WHERE monthly_pct > -100 AND figure_date BETWEEN date_trunc('month', first_date) AND last_day(index_date)
    ), 3)::DECIMAL(10, 2) AS monthly_pct
    FROM days
)
SELECT *, product(pow(1 + monthly_pct::DOUBLE / 100, 1 / 30)) OVER (PARTITION BY wallet ORDER BY index_date) AS level
FROM charged
