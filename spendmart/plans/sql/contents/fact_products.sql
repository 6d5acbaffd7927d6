SELECT id, valor, min(product_id) AS id_produto
FROM commitments JOIN purchases USING (id)
WHERE product_id IS NOT NULL
GROUP BY ALL
