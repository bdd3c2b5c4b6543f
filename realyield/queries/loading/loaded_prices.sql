-- uses: offered_prices
SELECT wallet, fund, price_date, nav, aum, horizon FROM fund_nav
UNION ALL
SELECT wallet, fund, price_date, nav, aum, horizon FROM offered_prices ANTI JOIN fund_nav USING (fund, price_date)
QUALIFY row_number() OVER (PARTITION BY fund, price_date ORDER BY fetched_at, payload_id, record_index, rule_order, wallet) = 1
