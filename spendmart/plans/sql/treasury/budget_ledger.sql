SELECT id, 'empenho' AS movimento, codigoug, codigo, valor, issued AS emissao FROM commitments
WHERE is_posted AND NOT annuls
UNION ALL SELECT id, 'anulacao', codigoug, codigo, -valor, issued FROM commitments WHERE is_posted AND annuls
UNION ALL SELECT id, 'pagamento', codigoug, codigone, -valor, issued FROM payments WHERE is_posted
