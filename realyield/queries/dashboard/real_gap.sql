-- uses: base100_race
SELECT asset.kind, asset.instrument, panel_date, asset.base100 - prices.base100 AS gap
FROM base100_race asset JOIN base100_race prices USING (panel_date)
WHERE asset.kind <> 'inflation' AND prices.kind = 'inflation'
