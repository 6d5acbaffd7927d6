SELECT segments[4] AS funcao, segments[5] AS subfuncao, count(DISTINCT id) AS qtd_empenhos
FROM tags
WHERE tag_type = 67
GROUP BY ALL
