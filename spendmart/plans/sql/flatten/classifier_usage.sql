SELECT type_name AS nome_tipo, tag_name AS valor_classificador, count(DISTINCT id) AS qtde_empenhos
FROM tags
WHERE tag_type IN (33, 28)
GROUP BY ALL
