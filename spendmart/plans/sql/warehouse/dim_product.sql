SELECT product_id AS id_produto_origem, product_name AS nome_produto, nullif(supply_unit, '') AS unidade_fornecimento
FROM purchases JOIN commitments USING (id)
WHERE product_id IS NOT NULL AND product_name IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY product_id
    ORDER BY issued DESC, product_name DESC, unidade_fornecimento DESC)
