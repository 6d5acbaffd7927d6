SELECT product_id AS id_produto_origem, product_name AS nome_produto, nullif(supply_unit, '') AS unidade_fornecimento,
       ['mantido', 'inserido', 'atualizado'][bit_or(stage) OVER (PARTITION BY product_id)] AS acao
FROM purchases JOIN (SELECT id, issued, if(ano <= 2022, 1, 2) AS stage FROM commitments) USING (id)
WHERE product_id IS NOT NULL AND product_name IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY product_id
    ORDER BY stage DESC, issued DESC, product_name DESC, unidade_fornecimento DESC)
