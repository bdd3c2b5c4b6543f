-- uses: asset_levels, asset_levels_by_rate
WITH followed AS (
    SELECT watchlist_id, metric IS NOT DISTINCT FROM 'rate' AS by_rate, 'fund' AS kind, unnest(wallets) AS instrument
    FROM watchlists
    UNION SELECT watchlist_id, metric IS NOT DISTINCT FROM 'rate', 'fx', 'Dólar ' || fx_type FROM watchlists
),
seen AS (
    SELECT watchlist_id, kind, instrument, day, level
    FROM (SELECT *, false AS by_rate FROM asset_levels UNION ALL SELECT *, true FROM asset_levels_by_rate)
    JOIN followed USING (by_rate, kind, instrument)
),
series AS (SELECT watchlist_id, kind, instrument, min(day) AS first_day FROM seen GROUP BY ALL),
starts AS (SELECT watchlist_id, max(first_day) AS first_date FROM series GROUP BY ALL),
dates AS (
    SELECT DISTINCT watchlist_id, first_date, day AS panel_date
    FROM seen JOIN starts USING (watchlist_id) WHERE day >= first_date
),
days AS (
    SELECT first_date, unnest(generate_series(first_date, max(panel_date), INTERVAL 1 DAY))::DATE AS panel_date
    FROM dates GROUP BY first_date
),
charged AS (
    SELECT *, coalesce((
        SELECT last(monthly_pct ORDER BY figure_date, monthly_pct) FROM inflation
        WHERE monthly_pct > -100 AND figure_date BETWEEN date_trunc('month', first_date) AND last_day(panel_date)
    ), 3)::DOUBLE AS pct
    FROM days
)
SELECT grid.*, level
FROM (SELECT watchlist_id, kind, instrument, panel_date FROM series JOIN dates USING (watchlist_id)) grid
ASOF JOIN seen ON seen.watchlist_id = grid.watchlist_id AND seen.kind = grid.kind
              AND seen.instrument = grid.instrument AND panel_date >= day
UNION ALL
SELECT watchlist_id, 'inflation', 'Inflación', panel_date, level
FROM dates JOIN (
    SELECT *, product(pow(1 + pct / 100, 1 / 30)) OVER (PARTITION BY first_date ORDER BY panel_date) AS level FROM charged
) USING (first_date, panel_date)
