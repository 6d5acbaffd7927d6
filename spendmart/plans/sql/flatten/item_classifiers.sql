SELECT id, codigo, nomecredor, amount AS valor_item, tag_type AS cod_tipo, type_name AS nome_tipo,
       tag_name AS valor_classificador
FROM empenhos JOIN items USING (id) JOIN item_tags USING (id, place)
