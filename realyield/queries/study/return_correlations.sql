-- uses: daily_returns
SELECT a.kind AS kind_a, a.instrument AS instrument_a, b.kind AS kind_b, b.instrument AS instrument_b, count(*) AS n_days,
       CASE WHEN min(a.return_pct) < max(a.return_pct) AND min(b.return_pct) < max(b.return_pct)
            THEN corr(a.return_pct, b.return_pct) END AS correlation
FROM daily_returns a JOIN daily_returns b USING (panel_date)
GROUP BY kind_a, instrument_a, kind_b, instrument_b
