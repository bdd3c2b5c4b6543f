-- uses: feed_records
SELECT fund, wallet, rule_order, arg_min(pattern, position) AS matched_pattern
FROM (SELECT DISTINCT record ->> 'fondo' AS fund FROM feed_records WHERE feed = 'funds' AND bad_field IS NULL)
JOIN (SELECT *, unnest(patterns) AS pattern, generate_subscripts(patterns, 1) AS position FROM wallet_rules)
    ON pattern <> '' AND contains(lower(fund), pattern)
GROUP BY ALL
