SELECT wallet, price_date, count(*) AS n_funds, (sum(nav) * 1000000)::DOUBLE / (count(*) * 1000000) AS mean_nav,
       sum(aum)::DECIMAL(30, 2) AS total_aum
FROM fund_nav
WHERE wallet IS NOT NULL AND nav > 0
GROUP BY ALL
