-- uses: daily_returns, return_statistics
WITH binned AS (
    SELECT kind, instrument, low, high,
           if(low = high, 1,
              ceil(greatest(log2(n) + 1, (high - low) / nullif(2 * (q3 - q1) / pow(n, 1 / 3), 0))))::BIGINT AS n_bins,
           least(floor((return_pct - low) / nullif(high - low, 0) * n_bins), n_bins - 1)::BIGINT AS bin_no
    FROM daily_returns JOIN return_statistics USING (kind, instrument)
    WHERE kind <> 'inflation'
)
SELECT kind, instrument, bin_no, n_bins, low + (high - low) * bin_no / n_bins AS bin_low,
       low + (high - low) * (bin_no + 1) / n_bins AS bin_high, count(*) AS n_returns
FROM binned
GROUP BY ALL
