-- uses: followed_levels
WITH returns AS (
    SELECT watchlist_id, kind, instrument, panel_date, (level / first(level) OVER recent - 1) * 100 AS return_pct
    FROM followed_levels
    WINDOW recent AS (PARTITION BY watchlist_id, kind, instrument ORDER BY -age RANGE BETWEEN days PRECEDING AND CURRENT ROW)
    QUALIFY max(age) OVER (PARTITION BY watchlist_id) - age >= days
),
assessed AS (
    SELECT watchlist_id, panel_date AS alert_date,
           first({'kind': kind, 'instrument': instrument} ORDER BY return_pct DESC, kind <> 'fund', instrument)
               FILTER (kind <> 'inflation') AS best,
           max(return_pct) FILTER (kind <> 'inflation') AS best_pct,
           max(return_pct) FILTER (kind = 'inflation') AS inflation_pct,
           best_pct > inflation_pct AS winning
    FROM returns GROUP BY watchlist_id, panel_date HAVING best_pct IS NOT NULL
)
SELECT watchlist_id, alert_date, winning, best.kind AS best_kind, best.instrument AS best_instrument, best_pct, inflation_pct
FROM assessed QUALIFY winning IS DISTINCT FROM lag(winning) OVER (PARTITION BY watchlist_id ORDER BY alert_date)
