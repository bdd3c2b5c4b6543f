-- uses: real_gap, period_kpis, contribution_summary, best_worst_gap, goal_breakdown, term_sensitivity
-- uses: lump_sum_summary, lump_sum_schedule, contribution_schedule, goal_schedule, quote_board
WITH totals (dataset, n_rows, total) AS (
    SELECT 'market_panel', count(*), sum(level) FROM market_panel
    UNION ALL SELECT 'base100_race', count(*), sum(base100) FROM base100_race
    UNION ALL SELECT 'real_gap', count(*), sum(gap) FROM real_gap
    UNION ALL SELECT 'period_kpis', count(*), sum(best_pct) FROM period_kpis
    UNION ALL SELECT 'trailing_rate', count(*), sum(annual_pct) FROM trailing_rate
    UNION ALL SELECT 'lump_sum_summary', count(*), sum(final_balance) FROM lump_sum_summary
    UNION ALL SELECT 'contribution_summary', count(*), sum(final_balance) FROM contribution_summary
    UNION ALL SELECT 'compare_funds', count(*), sum(final_balance) FROM compare_funds
    UNION ALL SELECT 'best_worst_gap', count(*), sum(advantage) FROM best_worst_gap
    UNION ALL SELECT 'required_contribution', count(*), sum(required) FROM required_contribution
    UNION ALL SELECT 'goal_breakdown', count(*), sum(amount) FROM goal_breakdown
    UNION ALL SELECT 'term_sensitivity', count(*), sum(payment) FROM term_sensitivity
    UNION ALL SELECT 'lump_sum_schedule', count(*), sum(balance) FROM lump_sum_schedule
    UNION ALL SELECT 'contribution_schedule', count(*), sum(balance) FROM contribution_schedule
    UNION ALL SELECT 'goal_schedule', count(*), sum(balance) FROM goal_schedule
    UNION ALL SELECT 'quote_board', count(*), sum(ask) FROM quote_board
)
SELECT dataset, n_rows, coalesce(total, 0)::DOUBLE AS control_total FROM totals
