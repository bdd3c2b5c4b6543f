-- uses: wallet_daily_mean
SELECT 'fund' AS kind, wallet AS instrument, price_date AS day, mean_nav AS level FROM wallet_daily_mean
UNION ALL
SELECT 'fx', 'Dólar ' || fx_type, quote_date, (sum(ask) * 100)::DOUBLE / (count(*) * 100)
FROM fx_history WHERE ask > 0 GROUP BY fx_type, quote_date
