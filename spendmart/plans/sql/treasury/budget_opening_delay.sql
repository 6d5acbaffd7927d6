SELECT codigoug, make_date(year(issued), 1, 1) AS inicio_do_ano, (min(dayofyear(issued)) - 1)::INTEGER AS dias
FROM posted_commitments
GROUP BY ALL
