-- uses: return_correlations
WITH members AS (
    SELECT watchlist_id, 'fund' AS kind, unnest(wallets) AS instrument FROM watchlists
    UNION SELECT watchlist_id, 'fx', 'Dólar Blue' FROM watchlists
    UNION SELECT watchlist_id, 'inflation', 'Inflación' FROM watchlists
)
SELECT watchlist_id, kind_a, instrument_a, kind_b, instrument_b, correlation
FROM members a (watchlist_id, kind_a, instrument_a)
JOIN members b (watchlist_id, kind_b, instrument_b) USING (watchlist_id)
JOIN return_correlations USING (kind_a, instrument_a, kind_b, instrument_b)
