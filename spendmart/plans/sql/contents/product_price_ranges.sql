SELECT product_id AS id_produto, min(price) AS menor_preco, max(price) AS maior_preco
FROM purchases
WHERE product_id IS NOT NULL
GROUP BY ALL
