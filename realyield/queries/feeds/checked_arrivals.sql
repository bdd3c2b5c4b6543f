-- Each distinct arrival with the list of column rules that it breaks.
SELECT DISTINCT *, [rule FOR rule IN [
    CASE WHEN fund IS NULL THEN 'fund_null' END,
    CASE WHEN price_date IS NULL THEN 'date_null' END,
    CASE WHEN length(wallet) > 50 THEN 'wallet_too_long' END,
    CASE WHEN length(fund) > 200 THEN 'fund_too_long' END,
    CASE WHEN length(horizon) > 20 THEN 'horizon_too_long' END,
    CASE WHEN nav IS NULL OR isnan(nav) OR nav < 1e-6 OR nav >= 1e12 THEN 'nav_invalid' END,
    CASE WHEN NOT isnan(aum) AND abs(aum) >= 1e18 THEN 'aum_overflow' END
] IF rule IS NOT NULL] AS broken
FROM nav_arrivals
