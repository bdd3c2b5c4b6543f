-- uses: market_panel
SELECT kind, instrument, panel_date,
       level / first_value(level) OVER (PARTITION BY kind, instrument ORDER BY panel_date) * 100 AS base100
FROM market_panel
WHERE panel_date >= (SELECT max(panel_date) - 90 FROM market_panel)
