-- uses: reachable_plans
SELECT plan_id, component, if(abs(exact) < 0.005, 0, exact) AS amount, amount / goal * 100 AS share_pct
FROM (
    SELECT *, unnest(['capital', 'contributions', 'interest']) AS component,
           unnest([capital, required * n, goal - capital - required * n]) AS exact
    FROM reachable_plans
)
