-- uses: goal_schedule
SELECT plan_id, month_no, format('${:,}', round_even(round(balance, 4), 0)::BIGINT) AS balance_text,
       format('${:,}', round_even(round(shortfall, 4), 0)::BIGINT) AS shortfall_text,
       format('{:.1f}%', round_even(progress_pct, 1)) AS progress_text
FROM goal_schedule
