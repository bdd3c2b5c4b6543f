WITH counts (table_name, n_rows, violations) AS (
    SELECT 'fund_nav', count(*), MAP {
        'fund_null': count(*) - count(fund),
        'price_date_null': count(*) - count(price_date),
        'wallet_too_long': count(*) FILTER (length(wallet) > 50),
        'fund_too_long': count(*) FILTER (length(fund) > 200),
        'horizon_too_long': count(*) FILTER (length(horizon) > 20),
        'key_repeated': count(fund || price_date) - count(DISTINCT fund || price_date)
    } FROM fund_nav
    UNION ALL
    SELECT 'fx_history', count(*), MAP {
        'fx_type_null': count(*) - count(fx_type),
        'quote_date_null': count(*) - count(quote_date),
        'fx_type_too_long': count(*) FILTER (length(fx_type) > 50),
        'key_repeated': count(fx_type || quote_date) - count(DISTINCT fx_type || quote_date)
    } FROM fx_history
    UNION ALL
    SELECT 'fx_spot', count(*), MAP {
        'source_id_null': count(*) - count(source_id),
        'fx_type_null': count(*) - count(fx_type),
        'loaded_at_null': count(*) - count(loaded_at),
        'bid_null': count(*) - count(bid),
        'ask_null': count(*) - count(ask),
        'fx_type_too_long': count(*) FILTER (length(fx_type) > 50),
        'key_repeated': count(source_id || ' ' || fx_type) - count(DISTINCT source_id || ' ' || fx_type)
    } FROM fx_spot
    UNION ALL
    SELECT 'inflation', count(*), MAP {
        'figure_date_null': count(*) - count(figure_date),
        'monthly_pct_null': count(*) - count(monthly_pct),
        'key_repeated': count(figure_date) - count(DISTINCT figure_date)
    } FROM inflation
    UNION ALL
    SELECT 'deposit_rates', count(*), MAP {
        'rate_date_null': count(*) - count(rate_date),
        'bank_too_long': count(*) FILTER (length(bank) > 150),
        'key_repeated': count(bank || rate_date) - count(DISTINCT bank || rate_date)
    } FROM deposit_rates
)
SELECT table_name, unnest(map_keys(violations)) AS rule, n_rows, unnest(map_values(violations)) AS n_violations
FROM counts
