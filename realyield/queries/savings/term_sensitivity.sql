-- uses: reachable_plans
WITH scenarios AS (
    SELECT *, (goal - capital * pow(1 + i, alt_months)) * i / (pow(1 + i, alt_months) - 1) AS exact
    FROM (
        SELECT *, unnest([1, 2, 3]) AS scenario, unnest([greatest(6, n - 12), n, least(60, n + 12)]) AS alt_months
        FROM reachable_plans
    )
)
SELECT plan_id, scenario, alt_months, if(abs(exact) < 0.005, 0, exact) AS payment,
       if(abs(exact * alt_months) < 0.005, 0, exact * alt_months) AS total_payments,
       if(abs(saving) < 0.005, 0, saving) AS monthly_saving
FROM (SELECT *, required - arg_max(exact, scenario) OVER (PARTITION BY plan_id) AS saving FROM scenarios)
