-- uses: yields_with_late_prices, prices_with_yields
-- As in any load, a yield that cannot be recomputed keeps its stored value.
SELECT DISTINCT fund, price_date, nav, revised.gap_days, coalesce(revised.annual_pct, earlier.annual_pct) AS annual_pct,
       earlier.was_stored IS NULL AS is_new, earlier.annual_pct AS old_annual_pct
FROM yields_with_late_prices revised
LEFT JOIN (SELECT *, true AS was_stored FROM prices_with_yields) earlier USING (fund, price_date, nav)
WHERE nav > 0 AND (is_new OR revised.gap_days IS DISTINCT FROM earlier.gap_days)
