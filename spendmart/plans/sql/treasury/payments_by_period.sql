SELECT year(issued)::INTEGER AS ano, quarter(issued)::INTEGER AS trimestre, month(issued)::INTEGER AS mes_num,
       day(issued)::INTEGER AS dia, count(*) AS qtd_pagamentos, sum(valor)::DECIMAL(28, 2) AS total
FROM payments
WHERE is_posted AND issued IS NOT NULL
GROUP BY issued
