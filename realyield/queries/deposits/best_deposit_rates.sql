-- uses: bank_offers
SELECT rate_date, audience, row_number() OVER (market ORDER BY offered_rate DESC, bank)::INTEGER AS place, bank,
       offered_rate, count(*) OVER market AS n_banks, median(offered_rate::DOUBLE) OVER market AS median_rate
FROM bank_offers
WINDOW market AS (PARTITION BY rate_date, audience)
QUALIFY place <= 3
