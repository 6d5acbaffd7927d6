SELECT id,
       coalesce(valor, (SELECT sum(valor_venda_real) FROM item_nota_fiscal WHERE id_nota_fiscal = id))::DECIMAL(28, 2)
           AS valor
FROM nota_fiscal
