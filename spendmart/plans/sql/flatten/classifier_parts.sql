SELECT id, codigo, type_name AS nome_tipo_classificador, tag_name AS valor_classificador,
       unnest(segments) AS parcela_valor
FROM empenhos JOIN tags USING (id)
WHERE tag_type = 33
