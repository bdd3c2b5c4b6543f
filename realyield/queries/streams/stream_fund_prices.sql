-- uses: load_fund_prices
SELECT * FROM load_fund_prices
