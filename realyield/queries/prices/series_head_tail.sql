SELECT wallet, side, place::INTEGER AS place, fund, price_date, nav
FROM (
    SELECT *, unnest(['head', 'tail']) AS side, unnest([from_start, from_end]) AS place
    FROM (
        SELECT *, row_number() OVER (PARTITION BY wallet ORDER BY price_date, fund, nav NULLS FIRST) AS from_start,
               count(*) OVER (PARTITION BY wallet) + 1 - from_start AS from_end
        FROM fund_nav WHERE wallet IS NOT NULL
    )
)
WHERE place <= 5
