-- uses: rated_plans
SELECT plan_id, annual_pct, capital * pow(1 + i, n) + contribution * (pow(1 + i, n) - 1) / i AS final_balance,
       capital + contribution * n AS paid_in,
       if(abs(final_balance - paid_in) < 0.005, 0, final_balance - paid_in) AS interest,
       interest / nullif(paid_in, 0) * 100 AS interest_pct, interest / n AS monthly_interest
FROM rated_plans
WHERE capital + contribution IS NOT NULL
