-- uses: rated_plans, required_contribution
SELECT rated_plans.*, required
FROM rated_plans JOIN required_contribution USING (plan_id)
WHERE status IN ('feasible', 'already_funded')
