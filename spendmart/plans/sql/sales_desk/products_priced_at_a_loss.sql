SELECT id AS id_produto, nome, valor_custo, valor_venda FROM produto WHERE NOT valor_venda > valor_custo
