-- uses: return_statistics
SELECT kind, instrument, n AS n_returns, round_even(mean, 3) AS mean_pct, round_even(std, 3) AS std_pct,
       round_even(low, 3) AS min_pct, round_even(q1, 3) AS q1_pct, round_even(median, 3) AS median_pct,
       round_even(q3, 3) AS q3_pct, round_even(high, 3) AS max_pct
FROM return_statistics
