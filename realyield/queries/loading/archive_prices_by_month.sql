SELECT date_trunc('month', price_date)::DATE AS month_start, count(*) AS n_rows, count(DISTINCT fund) AS n_funds,
       count(DISTINCT wallet) AS n_wallets, min(price_date) AS first_date, max(price_date) AS last_date,
       sum(nav)::DECIMAL(28, 6) AS nav_total
FROM fund_nav
GROUP BY ALL
