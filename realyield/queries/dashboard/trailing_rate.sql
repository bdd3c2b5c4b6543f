-- uses: market_panel
SELECT instrument AS wallet, count(*) AS n_rows,
       CASE WHEN n_rows >= 2
            THEN (pow(arg_max(level, panel_date) / arg_min(level, panel_date), 1 / n_rows) - 1) * 365 * 100 END AS raw_pct,
       least(greatest(coalesce(raw_pct, 35), 20), 60) AS annual_pct
FROM market_panel
WHERE kind = 'fund' AND panel_date >= (SELECT max(panel_date) - 30 FROM market_panel)
GROUP BY instrument
