-- uses: prices_with_yields
SELECT wallet, fund, price_date, gap_days, annual_pct FROM prices_with_yields
