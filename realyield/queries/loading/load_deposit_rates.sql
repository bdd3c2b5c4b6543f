-- uses: offered_deposits
SELECT bank, rate_date, client_rate, non_client_rate FROM deposit_rates ANTI JOIN offered_deposits USING (bank, rate_date)
UNION ALL
SELECT bank, rate_date, client_rate, non_client_rate FROM offered_deposits
QUALIFY bank IS NULL
     OR row_number() OVER (PARTITION BY bank, rate_date ORDER BY fetched_at DESC, payload_id DESC, record_index DESC) = 1
