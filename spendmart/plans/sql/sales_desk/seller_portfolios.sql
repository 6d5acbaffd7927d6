SELECT id_vendedor, s.nome AS nome_vendedor, id_cliente, c.nome AS nome_cliente,
       sum(valor)::DECIMAL(28, 2) AS valor_total
FROM nota_fiscal JOIN pessoa_fisica s ON s.id = id_vendedor JOIN pessoa_fisica c ON c.id = id_cliente
GROUP BY ALL
