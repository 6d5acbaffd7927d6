SELECT nullif(supply_unit, '') AS unidade, count(*) AS compras, count(DISTINCT product_id) AS qtd_produtos
FROM purchases
WHERE product_id IS NOT NULL
GROUP BY ALL
