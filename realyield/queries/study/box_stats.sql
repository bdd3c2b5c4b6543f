-- uses: daily_returns, return_statistics
SELECT kind, instrument, q1, median, q3,
       least(min(return_pct) FILTER (return_pct >= low_fence), q1) AS whisker_low,
       greatest(max(return_pct) FILTER (return_pct <= high_fence), q3) AS whisker_high,
       count(*) FILTER (return_pct NOT BETWEEN low_fence AND high_fence) AS n_outliers
FROM daily_returns JOIN return_statistics USING (kind, instrument)
WHERE kind <> 'inflation'
GROUP BY kind, instrument, q1, median, q3
