-- uses: calendar_panel, inflation_index_asof
SELECT kind, instrument, panel_date, if(kind = 'inflation', daily_pct, (level / previous - 1) * 100) AS return_pct
FROM (SELECT *, lag(level) OVER (PARTITION BY kind, instrument ORDER BY panel_date) AS previous FROM calendar_panel)
JOIN (SELECT index_date AS panel_date, daily_pct FROM inflation_index_asof WHERE fx_type = 'Blue') USING (panel_date)
WHERE previous IS NOT NULL
