-- uses: accepted_plans
WITH RECURSIVE search AS (
    SELECT *, 0::DOUBLE AS low, 0.5::DOUBLE AS step FROM accepted_plans WHERE capital + contribution + goal IS NOT NULL
    UNION ALL
    SELECT * REPLACE (
        if(capital * pow(1 + low + step, n) + contribution * list_sum([pow(1 + low + step, m) FOR m IN range(n)]) < goal,
           low + step, low) AS low,
        step / 2 AS step
    )
    FROM search WHERE step > 1e-16
)
SELECT plan_id,
       CASE WHEN capital + contribution * n >= goal THEN 'no_interest_needed'
            WHEN capital * pow(2, n) + contribution * (pow(2, n) - 1) < goal THEN 'out_of_reach'
            ELSE 'solved' END AS status,
       CASE status WHEN 'no_interest_needed' THEN 0 WHEN 'solved' THEN 1200 * (low + step) END AS annual_pct
FROM search
WHERE step <= 1e-16
