-- uses: reachable_plans
WITH RECURSIVE months AS (
    SELECT *, greatest((goal - capital * pow(1 + i, n)) * i / (pow(1 + i, n) - 1), 0) AS payment,
           0 AS month_no, capital AS balance
    FROM reachable_plans
    UNION ALL
    SELECT * REPLACE (month_no + 1 AS month_no, balance * (1 + i) + payment AS balance) FROM months WHERE month_no < n
)
SELECT plan_id, month_no, balance, if(goal - balance < 0.005 OR month_no = n, 0, goal - balance) AS shortfall,
       month_no / n * 100 AS progress_pct
FROM months
