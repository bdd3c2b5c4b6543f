-- uses: watchlist_kpis
SELECT watchlist_id, format('{:.2f}%', inflation_pct) AS inflation_text,
       format('{:.2f}%', fx_pct) AS fx_text, format('{:.2f}%', fx_pct - inflation_pct) AS fx_excess_text,
       best_instrument,
       format('{:.2f}%', best_pct) AS best_text, format('{:.2f}%', best_pct - inflation_pct) AS best_excess_text,
       CASE winning WHEN true THEN '🟢 Ganando' WHEN false THEN '🔴 Perdiendo' END AS status_text
FROM watchlist_kpis
