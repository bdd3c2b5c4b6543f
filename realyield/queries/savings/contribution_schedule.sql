-- uses: rated_plans
WITH RECURSIVE months AS (
    SELECT *, 0 AS month_no, capital AS balance FROM rated_plans WHERE capital + contribution IS NOT NULL
    UNION ALL
    SELECT * REPLACE (month_no + 1 AS month_no, balance * (1 + i) + contribution AS balance) FROM months WHERE month_no < n
)
SELECT plan_id, month_no,
       if(abs(COLUMNS(['balance', 'paid_in', 'interest'])) < 0.005, 0, COLUMNS(['balance', 'paid_in', 'interest']))
FROM (SELECT *, capital + contribution * month_no AS paid_in, balance - paid_in AS interest FROM months)
