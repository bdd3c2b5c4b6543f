SELECT rate_date, audience, bank, max(rate) AS offered_rate
FROM (SELECT *, unnest(['client', 'non_client']) AS audience, unnest([client_rate, non_client_rate]) AS rate FROM deposit_rates)
WHERE bank IS NOT NULL AND rate > 0
GROUP BY ALL
