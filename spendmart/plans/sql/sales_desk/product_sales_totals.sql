SELECT id_produto, sum(quantidade)::DECIMAL(28, 2) AS quantidade_vendida,
       sum(valor_venda_real)::DECIMAL(28, 2) AS receita,
       sum(valor_unitario::DECIMAL(20, 2) * quantidade) AS receita_de_tabela
FROM item_nota_fiscal
GROUP BY ALL
