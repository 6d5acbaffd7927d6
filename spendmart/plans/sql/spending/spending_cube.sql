SELECT grouping(ano, trimestre, tipo_fonte, modalidade)::INTEGER AS agregado, ano, trimestre, tipo_fonte, modalidade,
       count(*) AS qtd_empenhos, sum(valor)::DECIMAL(28, 2) AS total_empenhado
FROM (SELECT *, quarter(issued)::INTEGER AS trimestre, string_split(funding, '.')[1] AS tipo_fonte
    FROM coded_commitments)
WHERE is_posted AND codigoug IS NOT NULL
GROUP BY CUBE (ano, trimestre, tipo_fonte, modalidade)
HAVING count(*) > 0
