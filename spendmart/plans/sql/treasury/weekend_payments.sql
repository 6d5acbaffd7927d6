SELECT id, codigoug, codigone AS codigo, valor, issued AS pagamento, isodow(issued)::INTEGER AS dia_iso
FROM payments
WHERE is_posted AND dayname(issued) IN ('Saturday', 'Sunday')
