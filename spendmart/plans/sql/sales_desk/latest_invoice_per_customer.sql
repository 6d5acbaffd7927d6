SELECT id_cliente, data_venda, id, id_vendedor, valor
FROM nota_fiscal
WHERE id_cliente IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY id_cliente ORDER BY data_venda DESC NULLS LAST, id DESC)
