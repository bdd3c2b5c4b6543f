-- uses: prices_with_yields
-- replaces: fund_nav=prices_after_arrivals
SELECT fund, price_date, nav, is_new, gap_days, annual_pct
FROM prices_with_yields JOIN (SELECT DISTINCT fund, price_date, is_new FROM fund_nav) USING (fund, price_date)
