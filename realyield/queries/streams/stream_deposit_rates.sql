-- uses: load_deposit_rates
SELECT * FROM load_deposit_rates
