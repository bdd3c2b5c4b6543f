-- uses: watched_levels
SELECT watchlist_id, count(*) - 1 AS n_instruments,
       max(return_pct) FILTER (kind = 'inflation') AS inflation_pct,
       coalesce(max(return_pct) FILTER (kind = 'fx'), 0) AS fx_pct,
       first(instrument ORDER BY return_pct DESC, kind <> 'fund', instrument) FILTER (kind <> 'inflation') AS best_instrument,
       max(return_pct) FILTER (kind <> 'inflation') AS best_pct,
       best_pct > inflation_pct AS winning
FROM (
    SELECT watchlist_id, kind, instrument, (arg_max(level, panel_date) / arg_min(level, panel_date) - 1) * 100 AS return_pct
    FROM watched_levels GROUP BY ALL
)
GROUP BY watchlist_id
