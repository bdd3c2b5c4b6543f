-- uses: market_panel
-- Each asset's return over the last 90 days, beside that of inflation.
WITH period AS (
    SELECT kind, instrument, min(panel_date) AS start_date, max(panel_date) AS end_date,
           (arg_max(level, panel_date) / arg_min(level, panel_date) - 1) * 100 AS return_pct
    FROM market_panel WHERE panel_date >= (SELECT max(panel_date) - 90 FROM market_panel) GROUP BY ALL
)
SELECT *, (SELECT return_pct FROM period WHERE kind = 'inflation') AS inflation_pct FROM period WHERE kind <> 'inflation'
