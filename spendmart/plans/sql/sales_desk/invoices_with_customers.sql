SELECT id, id_cliente, (SELECT nome FROM pessoa_fisica p WHERE p.id = id_cliente) AS nome_cliente, valor
FROM nota_fiscal
