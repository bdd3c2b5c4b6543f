-- uses: period_returns
SELECT start_date, end_date, inflation_pct, fx_pct, fx_pct - inflation_pct AS fx_excess_pct,
       kind AS best_kind, instrument AS best_instrument, return_pct AS best_pct,
       return_pct - inflation_pct AS best_excess_pct, best_excess_pct > 0 AS winning
FROM (
    SELECT *, coalesce(max(return_pct) FILTER (kind = 'fx' AND instrument = 'Dólar Blue') OVER (), 0) AS fx_pct
    FROM period_returns
)
ORDER BY return_pct DESC, kind <> 'fund', instrument
LIMIT 1
