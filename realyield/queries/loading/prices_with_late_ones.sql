-- uses: valid_arrivals
SELECT wallet, fund, price_date, nav, aum, horizon FROM fund_nav
UNION ALL
SELECT wallet, fund, price_date, nav, aum, horizon FROM valid_arrivals ANTI JOIN fund_nav USING (fund, price_date)
WHERE fetched_at::DATE - price_date >= 10
QUALIFY row_number() OVER (PARTITION BY fund, price_date ORDER BY fetched_at, arrival_id) = 1
