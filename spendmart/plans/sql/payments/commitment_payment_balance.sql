WITH sides AS (
    SELECT codigoug, codigo, valor, true AS commits FROM commitments WHERE is_posted AND NOT annuls
    UNION ALL
    SELECT codigoug, codigone, valor, false FROM payments WHERE is_posted
), totals AS (
    SELECT codigoug, codigo,
           count(*) FILTER (commits) AS qtd_empenhos,
           coalesce(sum(valor) FILTER (commits), 0)::DECIMAL(28, 2) AS valor_empenhado,
           count(*) FILTER (NOT commits) AS qtd_pagamentos,
           coalesce(sum(valor) FILTER (NOT commits), 0)::DECIMAL(28, 2) AS valor_pago
    FROM sides
    WHERE codigoug IS NOT NULL AND codigo IS NOT NULL
    GROUP BY ALL
)
SELECT *, (valor_empenhado - valor_pago)::DECIMAL(28, 2) AS saldo,
       CASE WHEN qtd_empenhos = 0 THEN 'sem_empenho' WHEN qtd_pagamentos = 0 THEN 'sem_pagamento'
            WHEN saldo < 0 THEN 'pago_a_maior' WHEN saldo = 0 THEN 'quitado' ELSE 'parcial' END AS situacao
FROM totals
