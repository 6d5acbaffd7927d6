SELECT id AS id_pagamento, codigoug AS codigo_ug, codigone AS codigo_empenho, statusdocumento AS status_documento,
       valor AS valor_pago
FROM payments
