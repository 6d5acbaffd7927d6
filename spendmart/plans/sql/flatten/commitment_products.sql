SELECT id, codigo, nomecredor, product_name AS produto, description AS descricao, supply_unit AS unidade,
       quantity AS quantidade, price AS preco_unitario, total AS preco_total
FROM empenhos JOIN purchases USING (id)
