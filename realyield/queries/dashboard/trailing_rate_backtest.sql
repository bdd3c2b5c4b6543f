-- uses: market_panel
WITH framed AS (
    SELECT *, count(*) OVER past AS n_rows, first_value(level) OVER past AS earlier, last_value(level) OVER ahead AS later,
           max(panel_date) OVER () AS last_date
    FROM market_panel WHERE kind = 'fund'
    WINDOW past AS (PARTITION BY instrument ORDER BY panel_date RANGE INTERVAL 30 DAY PRECEDING),
           ahead AS (PARTITION BY instrument ORDER BY panel_date RANGE BETWEEN CURRENT ROW AND INTERVAL 30 DAY FOLLOWING)
)
SELECT instrument AS wallet, panel_date, n_rows,
       CASE WHEN n_rows < 2 THEN 35
            ELSE least(greatest((pow(level / earlier, 1 / n_rows) - 1) * 365 * 100, 20), 60) END AS annual_pct,
       annual_pct / 12 AS projected_pct,
       CASE WHEN panel_date + 30 <= last_date THEN (later / level - 1) * 100 END AS realized_pct
FROM framed
