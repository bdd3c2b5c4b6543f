-- Plans with an accepted term. An amount that is negative or not finite reads null.
SELECT plan_id, watchlist_id, wallet, term_months AS n,
       CASE WHEN isfinite(capital) AND capital >= 0 THEN capital END AS capital,
       CASE WHEN isfinite(contribution) AND contribution >= 0 THEN contribution END AS contribution,
       CASE WHEN isfinite(goal) AND goal >= 0 THEN goal END AS goal
FROM savings_plans
WHERE term_months BETWEEN 1 AND 60
