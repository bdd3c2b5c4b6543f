-- uses: offered_prices, offered_history, offered_spot, offered_inflation, offered_deposits
WITH offers (feed, name, day, fetched_at) AS (
    SELECT 'funds', fund, price_date, fetched_at FROM offered_prices
    UNION ALL SELECT 'fx_history', fx_type, quote_date, fetched_at FROM offered_history
    UNION ALL SELECT 'fx_spot', NULL, NULL, fetched_at FROM offered_spot
    UNION ALL SELECT 'inflation', '', figure_date, fetched_at FROM offered_inflation
    UNION ALL SELECT 'deposits', bank, rate_date, fetched_at FROM offered_deposits
),
stored (feed, name, day, is_stored) AS (
    SELECT 'funds', fund, price_date, true FROM fund_nav
    UNION SELECT 'fx_history', fx_type, quote_date, true FROM fx_history
    UNION SELECT 'inflation', '', figure_date, true FROM inflation
    UNION SELECT 'deposits', bank, rate_date, true FROM deposit_rates
),
judged AS (
    SELECT *, name IS NULL
              OR (is_stored IS NULL AND row_number() OVER (PARTITION BY feed, name, day ORDER BY fetched_at) = 1) AS inserted
    FROM offers LEFT JOIN stored USING (feed, name, day)
)
SELECT feed, fetched_at::DATE AS fetch_date, count(*) AS n_offered, count(*) FILTER (inserted) AS n_inserted,
       count(*) FILTER (NOT inserted AND feed IN ('inflation', 'deposits')) AS n_updated,
       count(*) FILTER (NOT inserted AND feed IN ('funds', 'fx_history')) AS n_skipped
FROM judged
GROUP BY ALL
