-- uses: market_panel
WITH monthly AS (
    SELECT kind, instrument, date_trunc('month', panel_date)::DATE AS month_start,
           (level / lag(level) OVER (PARTITION BY kind, instrument ORDER BY panel_date) - 1) * 100 AS return_pct
    FROM market_panel
    WHERE panel_date IN (SELECT max(panel_date) FROM market_panel GROUP BY date_trunc('month', panel_date))
),
compared AS (
    SELECT *, max(return_pct) FILTER (kind = 'inflation') OVER (PARTITION BY month_start) AS inflation_pct,
           max(return_pct) FILTER (kind = 'fx' AND instrument = 'Dólar Blue') OVER (PARTITION BY month_start) AS blue_pct
    FROM monthly
)
SELECT *, return_pct - inflation_pct AS excess_pct, return_pct > inflation_pct AS beats_inflation,
       return_pct > blue_pct AS beats_blue
FROM compared
WHERE kind <> 'inflation' AND return_pct IS NOT NULL
