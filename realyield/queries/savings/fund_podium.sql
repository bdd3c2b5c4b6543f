-- uses: accepted_plans, trailing_rate
SELECT plan_id, place, best.wallet, best.annual_pct, capital * pow(1 + best.annual_pct / 1200, n) AS final_balance,
       final_balance - capital * pow(1 + own.annual_pct / 1200, n) AS switch_gain
FROM accepted_plans
LEFT JOIN trailing_rate own USING (wallet)
JOIN (SELECT *, row_number() OVER (ORDER BY annual_pct DESC, wallet)::INTEGER AS place FROM trailing_rate) best ON place <= 3
WHERE capital > 0
