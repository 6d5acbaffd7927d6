SELECT TRY_CAST(ano AS SMALLINT) AS ano_exercicio, codigoug AS codigo_ug, count(*) AS fatos, count(*) AS ids_distintos,
       sum(valor)::DECIMAL(28, 2) AS total_empenhado, 0::BIGINT AS orfaos
FROM fit_commitments
WHERE codigoug IS NOT NULL
GROUP BY ALL
