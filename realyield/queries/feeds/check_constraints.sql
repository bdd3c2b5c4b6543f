-- uses: checked_arrivals, valid_arrivals
SELECT arrival_id, unnest(broken) AS violation FROM checked_arrivals
UNION ALL
SELECT arrival_id, 'key_stored' FROM valid_arrivals SEMI JOIN fund_nav USING (fund, price_date)
UNION ALL
SELECT arrival_id, 'key_repeated' FROM valid_arrivals ANTI JOIN fund_nav USING (fund, price_date)
QUALIFY row_number() OVER (PARTITION BY fund, price_date ORDER BY fetched_at, arrival_id) > 1
