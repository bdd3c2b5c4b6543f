SELECT quote_date, fx_type, ask, official_date, official_ask, (ask::DOUBLE / official_ask::DOUBLE - 1) * 100 AS premium_pct
FROM (SELECT * FROM fx_history WHERE ask > 0 AND fx_type <> 'Oficial')
ASOF LEFT JOIN (
    SELECT quote_date AS official_date, max(ask) AS official_ask
    FROM fx_history WHERE ask > 0 AND fx_type = 'Oficial' GROUP BY ALL
) ON quote_date >= official_date
