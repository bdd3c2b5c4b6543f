SELECT quote_date,
       max(ask) FILTER (fx_type = 'Oficial') AS oficial,
       max(ask) FILTER (fx_type = 'Blue') AS blue,
       max(ask) FILTER (fx_type = 'Bolsa') AS bolsa,
       max(ask) FILTER (fx_type = 'Contado con liquidación') AS ccl,
       max(ask) FILTER (fx_type = 'Mayorista') AS mayorista,
       max(ask) FILTER (fx_type = 'Cripto') AS cripto,
       max(ask) FILTER (fx_type = 'Tarjeta') AS tarjeta,
       count(*) FILTER (other) AS n_others,
       avg(ask) FILTER (other) AS others_mean
FROM (
    SELECT *, fx_type NOT IN ('Oficial', 'Blue', 'Bolsa', 'Contado con liquidación', 'Mayorista', 'Cripto', 'Tarjeta') AS other
    FROM fx_history WHERE ask > 0
)
GROUP BY quote_date
