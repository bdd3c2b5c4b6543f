-- uses: asset_levels
WITH series AS (SELECT kind, instrument, min(day) AS first_day FROM asset_levels GROUP BY ALL),
dates AS (SELECT DISTINCT day AS panel_date FROM asset_levels WHERE day >= (SELECT max(first_day) FROM series)),
grid AS (SELECT kind, instrument, panel_date FROM series JOIN dates ON panel_date >= first_day),
days AS (
    SELECT min(panel_date) AS first_date,
           unnest(generate_series(min(panel_date), max(panel_date), INTERVAL 1 DAY))::DATE AS day
    FROM dates
),
charged AS (
    SELECT day, coalesce((
        SELECT last(monthly_pct ORDER BY figure_date, monthly_pct) FROM inflation
        WHERE monthly_pct > -100 AND figure_date BETWEEN date_trunc('month', first_date) AND last_day(day)
    ), 3)::DOUBLE AS pct
    FROM days
)
SELECT grid.*, level
FROM grid ASOF JOIN asset_levels seen ON seen.kind = grid.kind AND seen.instrument = grid.instrument AND panel_date >= day
UNION ALL
SELECT 'inflation', 'Inflación', panel_date, product(pow(1 + pct / 100, 1 / 30) ORDER BY day)
FROM dates JOIN charged ON day <= panel_date GROUP BY panel_date
