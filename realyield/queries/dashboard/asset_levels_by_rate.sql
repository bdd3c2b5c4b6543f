-- uses: rate_index, asset_levels
SELECT 'fund' AS kind, wallet AS instrument, price_date AS day, level FROM rate_index
UNION ALL
SELECT * FROM asset_levels WHERE kind = 'fx'
