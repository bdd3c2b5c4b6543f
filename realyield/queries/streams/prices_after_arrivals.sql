-- uses: stream_late_dedup
SELECT wallet, fund, price_date, nav, aum, horizon, false AS is_new FROM fund_nav
UNION ALL
SELECT wallet, fund, price_date, nav, aum, horizon, true FROM stream_late_dedup ANTI JOIN fund_nav USING (fund, price_date)
