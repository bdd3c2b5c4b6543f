-- uses: rated_plans
SELECT plan_id, annual_pct, CASE WHEN goal > capital THEN greatest(payment, 0) END AS required,
       CASE WHEN goal <= capital THEN 'invalid'
            WHEN payment < 0 THEN 'already_funded'
            WHEN payment > 10000000 THEN 'unrealistic'
            ELSE 'feasible' END AS status
FROM (
    SELECT *, (goal - capital * pow(1 + i, n)) * i / (pow(1 + i, n) - 1) AS exact, if(abs(exact) < 0.005, 0, exact) AS payment
    FROM rated_plans WHERE capital + goal IS NOT NULL
)
