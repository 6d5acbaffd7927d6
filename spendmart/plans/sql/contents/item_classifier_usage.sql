SELECT tag_type AS cod_tipo, type_name AS nome_tipo, tag_name AS valor_classificador, count(DISTINCT id) AS qtd_empenhos
FROM item_tags
GROUP BY ALL
