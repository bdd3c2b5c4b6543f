-- uses: offered_inflation
-- There is one row per date even if the stored table repeats one.
SELECT figure_date, last(monthly_pct ORDER BY updated_at NULLS FIRST, monthly_pct) AS monthly_pct,
       first(created_at ORDER BY created_at NULLS FIRST) AS created_at, max(updated_at) AS updated_at
FROM inflation ANTI JOIN offered_inflation USING (figure_date)
GROUP BY figure_date
UNION ALL
SELECT figure_date, last(offer.monthly_pct ORDER BY fetched_at, payload_id, record_index),
       CASE WHEN count(stored.monthly_pct) > 0 THEN first(created_at ORDER BY created_at NULLS FIRST) ELSE min(fetched_at) END,
       max(fetched_at)
FROM offered_inflation offer LEFT JOIN inflation stored USING (figure_date)
GROUP BY figure_date
