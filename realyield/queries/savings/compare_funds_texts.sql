-- uses: compare_funds
SELECT plan_id, place, medal, wallet, format('{:.2f}%', annual_pct) AS annual_text,
       format('${:,}', round_even(final_balance, 0)::BIGINT) AS final_balance_text,
       format('${:,}', round_even(gain, 0)::BIGINT) AS gain_text, format('{:.2f}%', return_pct) AS return_text
FROM compare_funds
