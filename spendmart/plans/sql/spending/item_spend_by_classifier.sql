SELECT ano, tag_type AS cod_tipo, tag_name AS valor_classificador, count(*) AS qtd_itens,
       count(DISTINCT id) AS qtd_empenhos, sum(amount) AS total_itens
FROM commitments
JOIN items USING (id)
LEFT JOIN (SELECT DISTINCT id, place, tag_type, tag_name FROM item_tags) USING (id, place)
WHERE is_posted
GROUP BY ALL
