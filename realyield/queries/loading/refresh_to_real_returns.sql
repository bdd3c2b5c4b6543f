-- uses: period_returns
-- replaces: fund_nav=loaded_prices, fx_history=load_fx_history, inflation=load_inflation
SELECT *, return_pct - inflation_pct AS excess_pct, excess_pct > 0 AS winning FROM period_returns
