-- uses: prices_with_yields
SELECT * FROM prices_with_yields
