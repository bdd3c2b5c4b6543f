-- uses: wallet_daily_mean, backfill_fx_mid, inflation_index_asof
WITH calendar AS (SELECT index_date AS day, level FROM inflation_index_asof WHERE fx_type = 'Blue'),
seen AS (
    SELECT * FROM (
        SELECT 'fund' AS kind, wallet AS instrument, price_date AS day, mean_nav AS level FROM wallet_daily_mean
        UNION ALL
        SELECT 'fx', 'Dólar Blue', quote_date, (sum(mid) * 100)::DOUBLE / (count(*) * 100)
        FROM backfill_fx_mid WHERE fx_type = 'Blue' AND bid > 0 AND ask > 0 GROUP BY quote_date
        UNION ALL
        SELECT 'inflation', 'Inflación', day, level FROM calendar WHERE level IS NOT NULL
    ) SEMI JOIN calendar USING (day)
),
grid AS (
    SELECT kind, instrument, day AS panel_date
    FROM (SELECT kind, instrument, max(min(day)) OVER () AS start FROM seen GROUP BY kind, instrument)
    JOIN calendar ON day >= start
)
SELECT grid.*, level
FROM grid ASOF JOIN seen ON seen.kind = grid.kind AND seen.instrument = grid.instrument AND panel_date >= day
