SELECT id, codigo, nomecredor, valor AS valor_total_empenho, amount AS valor_item, tag_summary AS classificadores_resumo
FROM empenhos JOIN items USING (id)
