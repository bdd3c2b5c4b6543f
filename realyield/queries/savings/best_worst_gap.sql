-- uses: compare_funds
SELECT plan_id, count(*) AS n_wallets, arg_min(wallet, place) AS best_wallet,
       arg_min(COLUMNS(['annual_pct', 'final_balance', 'gain', 'return_pct']), place),
       arg_max(wallet, place) AS worst_wallet, max(final_balance) - min(final_balance) AS advantage
FROM compare_funds
GROUP BY plan_id
