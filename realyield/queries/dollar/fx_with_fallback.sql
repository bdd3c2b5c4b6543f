WITH quoted AS (SELECT fx_type, quote_date, ask FROM fx_history SEMI JOIN watchlists USING (fx_type) WHERE ask > 0)
SELECT *, false AS synthetic FROM quoted
UNION ALL
SELECT fx_type, unnest((SELECT list(DISTINCT price_date) FROM fund_nav)), 1200::DECIMAL(10, 2), true
FROM (SELECT fx_type FROM watchlists WHERE fx_type IS NOT NULL EXCEPT SELECT fx_type FROM quoted)
