SELECT year(data_venda)::INTEGER AS ano, id_forma_pagto, count(*) AS qtde_notas,
       sum(valor)::DECIMAL(28, 2) AS valor_total
FROM nota_fiscal
GROUP BY ALL
