-- uses: market_panel, market_panel_by_rate
-- All levels of inflation and of every series that a watchlist follows, with their age and the watchlist's period.
WITH panels AS (
    SELECT *, max(panel_date) OVER (PARTITION BY by_rate) - panel_date AS age
    FROM (SELECT *, false AS by_rate FROM market_panel UNION ALL SELECT *, true FROM market_panel_by_rate)
),
followed AS (
    SELECT watchlist_id, 'fund' AS kind, unnest(wallets) AS instrument FROM watchlists
    UNION SELECT watchlist_id, 'fx', 'Dólar ' || fx_type FROM watchlists
    UNION SELECT watchlist_id, 'inflation', 'Inflación' FROM watchlists
)
SELECT watchlist_id, kind, instrument, panel_date, level, age, if(window_days >= 1, window_days, 90) AS days
FROM (SELECT *, metric IS NOT DISTINCT FROM 'rate' AS by_rate FROM watchlists)
JOIN followed USING (watchlist_id)
JOIN panels USING (by_rate, kind, instrument)
