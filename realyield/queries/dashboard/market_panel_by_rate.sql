-- uses: market_panel
-- replaces: asset_levels=asset_levels_by_rate
SELECT * FROM market_panel
