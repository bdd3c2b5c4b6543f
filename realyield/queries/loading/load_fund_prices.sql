-- uses: prices_with_yields
-- replaces: fund_nav=loaded_prices
SELECT * EXCLUDE (gap_days) FROM prices_with_yields
