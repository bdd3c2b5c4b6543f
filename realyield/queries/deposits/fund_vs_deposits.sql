-- uses: annualized_yield, bank_offers
SELECT fund, price_date, annual_pct, count(*) AS n_banks, count(*) FILTER (bank_pct > annual_pct) AS n_banks_higher,
       max(bank_pct) AS best_bank_pct
FROM (SELECT *, row_number() OVER () AS price_no FROM annualized_yield WHERE annual_pct IS NOT NULL)
JOIN (SELECT *, (pow(1 + offered_rate::DOUBLE / 12, 12) - 1) * 100 AS bank_pct FROM bank_offers WHERE audience = 'client')
    ON rate_date = price_date
GROUP BY price_no, fund, price_date, annual_pct
