SELECT data_venda, sum(valor)::DECIMAL(28, 2) AS credito, 'VENDAS' AS conta, NULL::TEXT AS centro_de_custo
FROM nota_fiscal
GROUP BY data_venda
