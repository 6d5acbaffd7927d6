SELECT DISTINCT ON (p.id)
       p.id AS id_pagamento, c.id AS id_empenho_origem, strftime(p.issued, '%Y%m%d')::INTEGER AS sk_tempo_pagamento,
       c.codigoug AS codigo_ug, c.creditor AS documento, c.nature AS codigo_natureza, c.funding AS codigo_fonte,
       c.programme AS codigo_programa, p.statusdocumento AS status_documento, p.valor AS valor_pago
FROM payments p LEFT JOIN coded_commitments c ON c.codigoug = p.codigoug AND c.codigo = p.codigone
ORDER BY p.id, CASE WHEN c.issued <= p.issued THEN c.issued END DESC NULLS LAST, c.id
