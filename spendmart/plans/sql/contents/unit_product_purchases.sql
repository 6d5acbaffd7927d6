SELECT codigoug, product_id AS id_produto, count(*) AS compras, sum(total) AS total
FROM commitments JOIN purchases USING (id)
WHERE product_id IS NOT NULL
GROUP BY ALL
