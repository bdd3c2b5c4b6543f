-- uses: rated_plans
SELECT plan_id, wallet, annual_pct, capital * pow(1 + i, n) AS final_balance, final_balance - capital AS gain,
       gain / capital * 100 AS return_pct, return_pct / n AS monthly_return_pct
FROM rated_plans
WHERE capital > 0
