-- uses: return_statistics, calendar_base100, purchasing_power, box_stats, benchmark_correlation
SELECT kind, instrument, n AS n_returns, mean AS mean_pct, std AS std_pct, final_base100, final_power, n_outliers,
       blue_correlation
FROM return_statistics
JOIN box_stats USING (kind, instrument)
JOIN benchmark_correlation USING (kind, instrument)
JOIN (SELECT kind, instrument, arg_max(base100, panel_date) AS final_base100 FROM calendar_base100 GROUP BY ALL)
    USING (kind, instrument)
LEFT JOIN (SELECT kind, instrument, arg_max(power_index, panel_date) AS final_power FROM purchasing_power GROUP BY ALL)
    USING (kind, instrument)
