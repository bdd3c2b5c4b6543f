WITH closes AS (
    SELECT fund, date_trunc('month', price_date)::DATE AS month_start, price_date AS close_date, nav, aum
    FROM fund_nav WHERE nav > 0 AND aum > 0
    QUALIFY row_number() OVER (PARTITION BY fund, month_start ORDER BY price_date DESC, price_id DESC) = 1
),
split AS (
    SELECT *, lag(aum) OVER months * ((nav - lag(nav) OVER months)::DOUBLE / lag(nav) OVER months) AS earned,
           (aum - lag(aum) OVER months)::DOUBLE AS change
    FROM closes WINDOW months AS (PARTITION BY fund ORDER BY month_start)
)
SELECT fund, month_start, close_date, aum, if(abs(earned) < 0.005, 0, earned) AS earnings,
       if(abs(change - earned) < 0.005, 0, change - earned) AS net_flow
FROM split
