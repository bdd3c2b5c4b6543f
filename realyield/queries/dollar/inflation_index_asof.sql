WITH days AS (
    SELECT fx_type, min(quote_date) AS first_date,
           unnest(generate_series(min(quote_date), max(quote_date), INTERVAL 1 DAY))::DATE AS index_date
    FROM fx_history WHERE quote_date <= DATE '2024-12-20' AND bid > 0 AND ask > 0 GROUP BY fx_type
),
charged AS (
    SELECT fx_type, index_date, (
        SELECT (pow(1 + last(monthly_pct ORDER BY figure_date, monthly_pct)::DOUBLE / 100, 1 / 30) - 1) * 100
        FROM inflation WHERE monthly_pct > -100 AND figure_date BETWEEN first_date AND index_date
    ) AS daily_pct
    FROM days
)
SELECT *, 100 * product(1 + daily_pct / 100) OVER (PARTITION BY fx_type ORDER BY index_date) AS level FROM charged
