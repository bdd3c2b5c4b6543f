-- uses: accepted_plans, trailing_rate
SELECT plan_id, wallet, annual_pct, capital * pow(1 + annual_pct / 1200, n) AS final_balance,
       final_balance - capital AS gain, gain / capital * 100 AS return_pct,
       row_number() OVER (PARTITION BY plan_id ORDER BY annual_pct DESC, wallet)::INTEGER AS place,
       coalesce(['🥇', '🥈', '🥉'][place], '') AS medal
FROM (SELECT * EXCLUDE (wallet) FROM accepted_plans WHERE capital > 0)
JOIN (SELECT DISTINCT watchlist_id, unnest(wallets) AS wallet FROM watchlists) USING (watchlist_id)
JOIN trailing_rate USING (wallet)
