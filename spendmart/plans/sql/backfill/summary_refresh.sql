SELECT year(issued)::SMALLINT AS ano, month(issued)::SMALLINT AS mes_num, codigoug AS codigo_ug,
       nature AS codigo_natureza, count(*) FILTER (year(posted) <= 2022) AS qtd_antes,
       (sum(valor) FILTER (year(posted) <= 2022))::DECIMAL(28, 2) AS total_antes,
       count(*) AS qtd_depois, sum(valor)::DECIMAL(28, 2) AS total_depois
FROM coded_commitments
WHERE is_posted AND codigoug IS NOT NULL AND issued IS NOT NULL AND nature IS NOT NULL
GROUP BY ALL
