SELECT p.id, p.codigoug, c.codigo, min(c.issued) AS emissao, p.issued AS pagamento, p.valor
FROM payments p JOIN commitments c ON c.codigoug = p.codigoug AND c.codigo = p.codigone
WHERE p.is_posted
GROUP BY ALL
HAVING pagamento < emissao
