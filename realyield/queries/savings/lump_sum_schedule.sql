-- uses: rated_plans
SELECT plan_id, month_no, capital * pow(1 + i, month_no) AS balance, balance - capital AS gain
FROM (SELECT *, unnest(range(n + 1))::INTEGER AS month_no FROM rated_plans WHERE capital > 0)
