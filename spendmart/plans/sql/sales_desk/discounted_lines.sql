SELECT id_nota_fiscal, id_produto, nome, valor_venda::DECIMAL(20, 2) * quantidade - valor_venda_real AS desconto
FROM item_nota_fiscal JOIN produto ON id = id_produto
WHERE quantidade > 0 AND desconto > 0
