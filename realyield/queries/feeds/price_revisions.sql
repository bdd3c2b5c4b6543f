-- uses: valid_arrivals
SELECT fund, price_date, stored IS NOT NULL AS is_stored,
       CASE WHEN is_stored THEN stored_nav ELSE first_nav END AS kept_nav, latest_nav, n_arrivals, n_versions
FROM (
    SELECT fund, price_date, first(nav ORDER BY fetched_at, arrival_id) AS first_nav,
           last(nav ORDER BY fetched_at, arrival_id) AS latest_nav, count(*) AS n_arrivals, count(DISTINCT nav) AS n_versions
    FROM valid_arrivals GROUP BY ALL
)
LEFT JOIN (SELECT fund, price_date, max(nav) AS stored_nav, true AS stored FROM fund_nav GROUP BY ALL) USING (fund, price_date)
WHERE kept_nav IS DISTINCT FROM latest_nav
