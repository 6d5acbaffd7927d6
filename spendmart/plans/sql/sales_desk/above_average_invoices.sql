SELECT id, data_venda, valor FROM nota_fiscal WHERE valor > (SELECT avg(valor) FROM nota_fiscal)
