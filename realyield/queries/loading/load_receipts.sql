-- uses: offered_prices, offered_history, offered_spot, offered_inflation, offered_deposits
WITH responses AS (
    SELECT DISTINCT payload_id, feed, if(fetched_at < TIMESTAMP '2025-01-01', 1, 2) AS run_no FROM payloads
),
offers (table_name, name, day, payload_id) AS (
    SELECT 'fund_nav', fund, price_date, payload_id FROM offered_prices
    UNION ALL SELECT 'fx_history', fx_type, quote_date, payload_id FROM offered_history
    UNION ALL SELECT 'inflation', '', figure_date, payload_id FROM offered_inflation
    UNION ALL SELECT 'deposit_rates', bank, rate_date, payload_id FROM offered_deposits
),
stored (table_name, name, day, n_stored) AS (
    SELECT 'fund_nav', fund, price_date, count(*) FROM fund_nav GROUP BY fund, price_date
    UNION ALL SELECT 'fx_history', fx_type, quote_date, count(*) FROM fx_history GROUP BY fx_type, quote_date
    UNION ALL SELECT 'inflation', '', figure_date, count(*) FROM inflation GROUP BY figure_date
    UNION ALL SELECT 'deposit_rates', bank, rate_date, count(*) FROM deposit_rates GROUP BY bank, rate_date
),
offered_keys AS (
    SELECT *, run_no = min(run_no) OVER (PARTITION BY table_name, name, day) AS is_first,
           is_first AND n_stored IS NULL AS is_new
    FROM (SELECT DISTINCT table_name, name, day, run_no FROM offers JOIN responses USING (payload_id) WHERE name IS NOT NULL)
    LEFT JOIN stored USING (table_name, name, day)
),
snapshots AS (
    SELECT source_id, 0 AS run_no, count(*) AS n_rows FROM fx_spot GROUP BY source_id
    UNION ALL
    SELECT source_id, run_no, count(*) FROM offered_spot JOIN responses USING (payload_id)
    GROUP BY source_id, run_no, fetched_at, payload_id
    QUALIFY row_number() OVER (PARTITION BY source_id, run_no ORDER BY fetched_at DESC, payload_id DESC) = 1
),
effects (run_no, table_name, inserted, updated, removed) AS (
    SELECT run_no, table_name, is_new::INTEGER, (NOT is_new AND table_name IN ('inflation', 'deposit_rates'))::INTEGER,
           if(table_name = 'deposit_rates' AND is_first, coalesce(n_stored - 1, 0), 0)
    FROM offered_keys
    UNION ALL SELECT run_no, table_name, 1, 0, 0 FROM offers JOIN responses USING (payload_id) WHERE name IS NULL
    UNION ALL SELECT run_no, 'fx_spot', n_rows, 0, lag(n_rows, 1, 0) OVER (PARTITION BY source_id ORDER BY run_no) FROM snapshots
    UNION ALL SELECT 1, table_name, 0, 0, n_stored - 1 FROM stored WHERE table_name = 'inflation'
),
loaders (table_name, feed, n_given) AS (
    SELECT 'deposit_rates', 'deposits', count(*) FROM deposit_rates
    UNION ALL SELECT 'fx_spot', 'fx_spot', count(*) FROM fx_spot
    UNION ALL SELECT 'fx_history', 'fx_history', count(*) FROM fx_history
    UNION ALL SELECT 'inflation', 'inflation', count(*) FROM inflation
    UNION ALL SELECT 'fund_nav', 'funds', count(*) FROM fund_nav
),
loads AS (
    SELECT run_no, table_name, feed, n_given, coalesce(sum(inserted), 0)::BIGINT AS n_inserted,
           coalesce(sum(updated), 0)::BIGINT AS n_updated, coalesce(sum(removed), 0)::BIGINT AS n_removed
    FROM (SELECT *, unnest([1, 2]) AS run_no FROM loaders) LEFT JOIN effects USING (run_no, table_name)
    GROUP BY ALL
)
SELECT run_no, table_name,
       (SELECT count(*) FROM responses WHERE feed = loads.feed AND run_no = loads.run_no) AS n_responses,
       n_inserted, n_updated, n_removed,
       (n_given + sum(n_inserted - n_removed) OVER (PARTITION BY table_name ORDER BY run_no))::BIGINT AS rows_after
FROM loads
