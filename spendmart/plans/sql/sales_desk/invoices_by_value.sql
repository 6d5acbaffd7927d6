SELECT id, numero_nf, valor FROM nota_fiscal ORDER BY valor DESC NULLS FIRST, id
