SELECT codigoug, make_date(year(issued) + 1, 1, 1) - 1 AS fim_do_ano, sum(valor)::DECIMAL(28, 2) AS total,
       coalesce(sum(valor) FILTER (month(issued) = 12 AND day(issued) >= 17), 0)::DECIMAL(28, 2) AS total_no_fim,
       total_no_fim::DOUBLE / nullif(total, 0)::DOUBLE AS fatia_no_fim
FROM posted_commitments
GROUP BY 1, 2
