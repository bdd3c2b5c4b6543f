-- uses: checked_arrivals
SELECT arrival_id, fetched_at, wallet, fund, price_date, TRY_CAST(nav::VARCHAR AS DECIMAL(18, 6)) AS nav,
       CASE WHEN aum <> 0 THEN TRY_CAST(aum::VARCHAR AS DECIMAL(20, 2)) END AS aum, horizon
FROM checked_arrivals
WHERE len(broken) = 0
