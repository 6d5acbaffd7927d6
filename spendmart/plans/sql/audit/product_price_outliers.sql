SELECT id, place AS posicao, product_id AS id_produto, nullif(supply_unit, '') AS unidade, price AS preco_unitario,
       quantile_disc(price, 0.5) OVER good AS preco_mediano, count(*) OVER good AS compras,
       price::DOUBLE / preco_mediano::DOUBLE AS razao
FROM purchases
WHERE product_id IS NOT NULL AND price > 0
WINDOW good AS (PARTITION BY product_id, nullif(supply_unit, ''))
QUALIFY compras >= 5 AND price > 3 * preco_mediano
