SELECT id_nota_fiscal, id_produto, valor_venda_real - valor_custo::DECIMAL(20, 2) * quantidade AS lucro_bruto
FROM item_nota_fiscal LEFT JOIN produto ON id = id_produto
