-- uses: rated_plans, trailing_rate_backtest
WITH ranges AS (
    SELECT wallet, quantile_cont(annual_pct, 0.1) AS low, quantile_cont(annual_pct, 0.9) AS high
    FROM trailing_rate_backtest GROUP BY wallet
),
scenarios AS (
    SELECT plan_id, capital, contribution, goal, n, unnest(['pessimistic', 'base', 'optimistic']) AS scenario,
           unnest([least(low, annual_pct), annual_pct, greatest(high, annual_pct)]) AS pct
    FROM rated_plans JOIN ranges USING (wallet)
    WHERE capital + contribution IS NOT NULL
)
SELECT plan_id, scenario, pct AS annual_pct,
       capital * pow(1 + pct / 1200, n) + contribution * (pow(1 + pct / 1200, n) - 1) / (pct / 1200) AS final_balance,
       if(goal - final_balance < 0.005, 0, goal - final_balance) AS shortfall, shortfall = 0 AS goal_met
FROM scenarios
