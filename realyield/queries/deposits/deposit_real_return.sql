-- uses: bank_offers
WITH monthly AS (
    SELECT bank, date_trunc('month', rate_date)::DATE AS month_start, count(*) AS n_days,
           avg(offered_rate) * 100 / 12 AS deposit_pct
    FROM bank_offers WHERE audience = 'client' GROUP BY ALL
),
figures AS (
    SELECT date_trunc('month', figure_date)::DATE AS month_start,
           last(monthly_pct ORDER BY figure_date, monthly_pct) AS inflation_pct
    FROM inflation GROUP BY ALL
)
SELECT bank, month_start, n_days, deposit_pct, inflation_pct,
       if(abs(deposit_pct - inflation_pct) < 1e-9, 0, deposit_pct - inflation_pct) AS excess_pct, excess_pct > 0 AS winning
FROM monthly LEFT JOIN figures USING (month_start)
