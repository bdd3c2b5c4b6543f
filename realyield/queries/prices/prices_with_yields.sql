WITH paired AS (
    SELECT today.wallet, today.fund, today.price_date, today.nav, today.aum, today.horizon,
           CASE WHEN today.nav > 0 THEN (today.price_date - earlier.price_date)::INTEGER END AS gap_days,
           (pow(today.nav::DOUBLE / earlier.nav::DOUBLE, 365 / gap_days) - 1) * 100 AS pct
    FROM fund_nav today
    ASOF LEFT JOIN (SELECT fund, price_date, max(nav) AS nav FROM fund_nav WHERE nav > 0 GROUP BY ALL) earlier
        ON today.fund = earlier.fund AND today.price_date > earlier.price_date
)
SELECT * EXCLUDE (pct), CASE WHEN pct < 1e12 THEN round(pct, 6) END AS annual_pct FROM paired
