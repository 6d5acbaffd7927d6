SELECT c.id, codigo, product_name AS primeiro_produto
FROM commitments c LEFT JOIN purchases p ON p.id = c.id AND place = 0
