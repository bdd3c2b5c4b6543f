-- uses: bank_offers
WITH offers AS (SELECT * FROM bank_offers WHERE audience = 'client'),
lifetimes AS (SELECT bank, min(rate_date) AS first_day, max(rate_date) AS last_day FROM offers GROUP BY bank),
terms AS (
    SELECT bank, n_before + 1 AS term_no, first_day + 30 * n_before AS opened_on
    FROM (SELECT *, unnest(generate_series(0, (last_day - first_day) // 30))::INTEGER AS n_before FROM lifetimes)
),
figures AS (
    SELECT date_trunc('month', figure_date)::DATE AS month_start,
           pow(1 + last(monthly_pct ORDER BY figure_date, monthly_pct)::DOUBLE / 100, 1 / 30) AS factor
    FROM inflation WHERE monthly_pct > -100 GROUP BY ALL
),
measured AS (
    SELECT bank, term_no, opened_on, if(count(factor) = 30, product(factor), NULL) AS price_growth
    FROM (SELECT *, opened_on + unnest(range(30))::INTEGER AS term_day FROM terms)
    LEFT JOIN figures ON month_start = date_trunc('month', term_day)::DATE
    GROUP BY bank, term_no, opened_on
),
levels AS (
    SELECT measured.bank, term_no, opened_on, offered_rate,
           100 * product(1 + offered_rate::DOUBLE * 30 / 365) OVER so_far AS balance,
           if(count(price_growth) OVER so_far = term_no, 100 * product(price_growth) OVER so_far, NULL) AS inflation_level
    FROM measured ASOF JOIN offers ON measured.bank = offers.bank AND opened_on >= rate_date
    WINDOW so_far AS (PARTITION BY measured.bank ORDER BY term_no)
)
SELECT *, balance - inflation_level AS real_gap FROM levels
