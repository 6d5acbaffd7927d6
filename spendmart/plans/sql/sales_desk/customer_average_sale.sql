SELECT id_cliente, sum(valor)::DOUBLE / count(valor) AS ticket_medio FROM nota_fiscal
WHERE id_cliente IS NOT NULL GROUP BY ALL
