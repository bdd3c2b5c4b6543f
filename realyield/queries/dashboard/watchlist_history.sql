-- uses: watched_levels
SELECT *, CASE WHEN kind <> 'inflation'
               THEN base100 - max(base100) FILTER (kind = 'inflation') OVER (PARTITION BY watchlist_id, panel_date) END AS gap
FROM (
    SELECT watchlist_id, kind, instrument, panel_date,
           level / first_value(level) OVER (PARTITION BY watchlist_id, kind, instrument ORDER BY panel_date) * 100 AS base100
    FROM watched_levels
)
