-- uses: accepted_plans, market_panel
WITH growth AS (
    SELECT kind, instrument, panel_date AS start_date, max(panel_date) OVER () - panel_date AS age,
           arg_max(level, panel_date) OVER (PARTITION BY kind, instrument) / level AS factor
    FROM market_panel
),
dated AS (
    SELECT *, (SELECT min(start_date) FROM growth WHERE kind = 'inflation' AND age <= 30 * n) AS start_date
    FROM accepted_plans WHERE capital > 0
)
SELECT plan_id, dated.start_date, capital * own.factor AS wallet_value, capital * prices.factor AS inflation_value,
       capital * blue.factor AS blue_value,
       wallet_value > inflation_value AS beats_inflation, wallet_value > blue_value AS beats_blue
FROM dated
JOIN growth own ON own.start_date = dated.start_date AND own.kind = 'fund' AND own.instrument = wallet
JOIN growth prices ON prices.start_date = dated.start_date AND prices.kind = 'inflation'
LEFT JOIN growth blue ON blue.start_date = dated.start_date AND blue.kind = 'fx' AND blue.instrument = 'Dólar Blue'
