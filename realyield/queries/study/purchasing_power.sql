-- uses: daily_returns
SELECT *, 100 * product(1 + real_pct / 100) OVER (PARTITION BY kind, instrument ORDER BY panel_date) AS power_index
FROM (
    SELECT asset.kind, asset.instrument, panel_date, asset.return_pct - prices.return_pct AS real_pct
    FROM daily_returns asset JOIN daily_returns prices USING (panel_date)
    WHERE asset.kind <> 'inflation' AND prices.kind = 'inflation'
)
