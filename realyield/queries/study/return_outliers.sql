-- uses: daily_returns, return_statistics
SELECT kind, instrument, panel_date, return_pct, if(return_pct < low_fence, 'low', 'high') AS side
FROM daily_returns JOIN return_statistics USING (kind, instrument)
WHERE kind <> 'inflation' AND return_pct NOT BETWEEN low_fence AND high_fence
