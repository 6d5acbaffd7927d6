SELECT id, codigo, nomecredor, tag_type AS cod_tipo, type_name AS nome_tipo, tag_name AS valor_classificador
FROM empenhos JOIN tags USING (id)
