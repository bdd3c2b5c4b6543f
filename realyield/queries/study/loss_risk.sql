-- uses: calendar_panel, daily_returns
WITH peaks AS (SELECT *, max(level) OVER (PARTITION BY kind, instrument ORDER BY panel_date) AS peak FROM calendar_panel),
runs AS (
    SELECT *, count(*) FILTER (level = peak) OVER (PARTITION BY kind, instrument ORDER BY panel_date) AS run FROM peaks
),
lengths AS (SELECT *, count(*) FILTER (level < peak) OVER (PARTITION BY kind, instrument, run) AS days_under FROM runs)
SELECT kind, instrument, count(*) FILTER (return_pct < 0) AS n_loss_days, min(return_pct) AS worst_day_pct,
       max((1 - level / peak) * 100) AS max_drawdown_pct, max(days_under) AS underwater_days
FROM daily_returns JOIN lengths USING (kind, instrument, panel_date)
WHERE kind <> 'inflation'
GROUP BY ALL
