-- uses: accepted_plans, trailing_rate
SELECT accepted_plans.*, annual_pct, annual_pct / 1200 AS i FROM accepted_plans JOIN trailing_rate USING (wallet)
