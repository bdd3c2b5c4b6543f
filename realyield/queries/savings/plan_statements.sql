-- uses: lump_sum_schedule, contribution_schedule, term_sensitivity
WITH lines AS (
    SELECT plan_id, 'lump_sum' AS section, month_no AS line_no, NULL AS term_text, [balance, NULL, gain] AS amounts
    FROM lump_sum_schedule
    UNION ALL SELECT plan_id, 'contribution', month_no, NULL, [balance, paid_in, interest] FROM contribution_schedule
    UNION ALL SELECT plan_id, 'term', scenario, alt_months || ' meses', [payment, NULL, NULL] FROM term_sensitivity
),
shown AS (
    SELECT *, [
        if(x < 0, '$-', '$') || format('{:,.0f}', if(
            abs(abs(x) % 1 - 0.5) <= 0.0001, floor(abs(x)) + floor(abs(x)) % 2, round(abs(x))
        )) FOR x IN amounts
    ] AS texts
    FROM lines
)
SELECT plan_id, section, line_no, term_text, texts[1] || if(section = 'term', '/mes', '') AS amount_text,
       texts[2] AS paid_in_text, texts[3] AS gain_text
FROM shown
