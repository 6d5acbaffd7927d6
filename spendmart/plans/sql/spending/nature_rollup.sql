WITH levels AS (
    SELECT ano, valor, creditor, nivel::INTEGER AS nivel, string_split(nature, '.')[1:nivel] AS pieces
    FROM coded_commitments, range(5) depths(nivel)
    WHERE is_posted AND codigoug IS NOT NULL AND nature IS NOT NULL
)
SELECT ano, nivel, pieces[1] AS categoria, pieces[2] AS grupo, pieces[3] AS modalidade_aplicacao, pieces[4] AS elemento,
       count(*) AS qtd_empenhos, sum(valor)::DECIMAL(28, 2) AS total_empenhado, count(DISTINCT creditor) AS qtd_credores
FROM levels
GROUP BY ALL
