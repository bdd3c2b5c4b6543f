-- uses: base100_race
-- replaces: asset_levels=asset_levels_by_rate
SELECT * FROM base100_race
