-- uses: load_fund_prices, load_fx_history, load_fx_spot, load_inflation, load_deposit_rates
WITH held (stage, table_name, row_date, value, is_derived) AS (
    SELECT 'before', 'fund_nav', price_date, nav, false FROM fund_nav
    UNION ALL SELECT 'before', 'fx_history', quote_date, ask, false FROM fx_history
    UNION ALL SELECT 'before', 'fx_spot', loaded_at::DATE, ask, false FROM fx_spot
    UNION ALL SELECT 'before', 'inflation', figure_date, monthly_pct, false FROM inflation
    UNION ALL SELECT 'before', 'deposit_rates', rate_date, client_rate, false FROM deposit_rates
    UNION ALL SELECT 'after', 'fund_nav', price_date, nav, annual_pct IS NOT NULL FROM load_fund_prices
    UNION ALL SELECT 'after', 'fx_history', quote_date, ask, mid IS NOT NULL FROM load_fx_history
    UNION ALL SELECT 'after', 'fx_spot', loaded_at::DATE, ask, mid IS NOT NULL FROM load_fx_spot
    UNION ALL SELECT 'after', 'inflation', figure_date, monthly_pct, false FROM load_inflation
    UNION ALL SELECT 'after', 'deposit_rates', rate_date, client_rate, false FROM load_deposit_rates
)
SELECT stage, table_name, row_date, count(*) AS n_rows, sum(value)::DECIMAL(28, 6) AS value_total,
       count(*) FILTER (is_derived) AS n_derived
FROM held
GROUP BY ALL
