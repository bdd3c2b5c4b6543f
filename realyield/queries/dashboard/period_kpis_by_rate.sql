-- uses: period_kpis
-- replaces: asset_levels=asset_levels_by_rate
SELECT * FROM period_kpis
