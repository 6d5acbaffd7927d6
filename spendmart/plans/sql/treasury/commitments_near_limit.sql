SELECT id, codigoug, codigo, valor, creditor AS documento FROM commitments
WHERE is_posted AND valor >= 45000 AND valor <= 50000
