-- uses: prices_with_yields
-- replaces: fund_nav=prices_with_late_ones
SELECT * FROM prices_with_yields
