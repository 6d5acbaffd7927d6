SELECT nome AS nome_produto,
       (SELECT descricao FROM categoria c WHERE c.id = p.id_categoria) AS categoria_produto,
       valor_custo AS custo_produto, valor_venda AS venda_produto
FROM produto p
