-- uses: asset_levels
SELECT kind, instrument, count(*) AS n_dates, min(day) AS first_date, max(day) AS last_date,
       arg_min(level, day) AS first_level, arg_max(level, day) AS last_level,
       min(level) AS min_level, max(level) AS max_level,
       (max(max(day)) OVER () - max(day))::INTEGER AS days_stale, min(day) = max(min(day)) OVER () AS starts_last
FROM asset_levels
GROUP BY kind, instrument
