-- uses: return_correlations
SELECT kind_a AS kind, instrument_a AS instrument, n_days, max(correlation) FILTER (kind_b = 'fx') AS blue_correlation,
       max(correlation) FILTER (kind_b = 'inflation') AS inflation_correlation
FROM return_correlations
GROUP BY ALL
