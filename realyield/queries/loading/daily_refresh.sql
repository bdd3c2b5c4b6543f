-- uses: rejected_records, load_deposit_rates, load_fx_spot, load_fx_history, load_inflation, loaded_prices
WITH steps (step_no, table_name, feed, rows_before, rows_after) AS (
    SELECT 1, 'deposit_rates', 'deposits', (SELECT count(*) FROM deposit_rates), count(*) FROM load_deposit_rates
    UNION ALL SELECT 2, 'fx_spot', 'fx_spot', (SELECT count(*) FROM fx_spot), count(*) FROM load_fx_spot
    UNION ALL SELECT 3, 'fx_history', 'fx_history', (SELECT count(*) FROM fx_history), count(*) FROM load_fx_history
    UNION ALL SELECT 4, 'inflation', 'inflation', (SELECT count(*) FROM inflation), count(*) FROM load_inflation
    UNION ALL SELECT 5, 'fund_nav', 'funds', (SELECT count(*) FROM fund_nav), count(*) FROM loaded_prices
)
SELECT step_no, table_name,
       (SELECT count(*) FROM route_responses r WHERE r.feed = steps.feed) AS n_responses,
       (SELECT count(*) FROM route_responses r WHERE r.feed = steps.feed AND outcome IN ('http_error', 'malformed')) AS n_failed,
       (SELECT count(*) FROM rejected_records r WHERE r.feed = steps.feed) AS n_rejected,
       rows_before, rows_after
FROM steps
