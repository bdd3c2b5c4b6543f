-- uses: daily_returns
SELECT kind, instrument, count(*) AS n, avg(return_pct) AS mean, stddev_samp(return_pct) AS std,
       min(return_pct) AS low, max(return_pct) AS high, quantile_cont(return_pct, 0.25) AS q1,
       quantile_cont(return_pct, 0.5) AS median, quantile_cont(return_pct, 0.75) AS q3,
       q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM daily_returns
GROUP BY kind, instrument
