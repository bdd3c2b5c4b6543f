-- uses: calendar_base100
WITH held AS (
    SELECT watchlist_id, instrument, panel_date, base100,
           (base100 / lag(base100) OVER (PARTITION BY watchlist_id, instrument ORDER BY panel_date) - 1) * 100 AS return_pct
    FROM (SELECT DISTINCT watchlist_id, unnest(wallets) AS instrument FROM watchlists)
    JOIN calendar_base100 USING (instrument)
    WHERE kind = 'fund'
),
singles AS (
    SELECT watchlist_id, count(*) AS n_wallets, avg(if(deviation < 1e-9, 0, deviation)) AS single
    FROM (SELECT watchlist_id, stddev_samp(return_pct) AS deviation FROM held GROUP BY watchlist_id, instrument)
    GROUP BY watchlist_id
),
mixes AS (
    SELECT watchlist_id, arg_max(level, panel_date) AS final_base100, stddev_samp(return_pct) AS mix
    FROM (
        SELECT *, (level / lag(level) OVER (PARTITION BY watchlist_id ORDER BY panel_date) - 1) * 100 AS return_pct
        FROM (SELECT watchlist_id, panel_date, avg(base100) AS level FROM held GROUP BY ALL)
    )
    GROUP BY watchlist_id
)
SELECT watchlist_id, n_wallets, final_base100,
       final_base100 - (SELECT arg_max(base100, panel_date) FROM calendar_base100 WHERE kind = 'inflation') AS gap,
       if(mix < 1e-9, 0, mix) AS mix_std_pct, if(single < 1e-9, 0, single) AS single_std_pct
FROM singles JOIN mixes USING (watchlist_id)
