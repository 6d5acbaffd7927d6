WITH taken AS (SELECT * FROM commitments WHERE is_posted AND NOT annuls AND valor > 0)
SELECT a.id AS id_a, b.id AS id_b, codigoug, creditor AS codigocredor, valor, abs(a.issued - b.issued)::INTEGER AS dias
FROM taken a JOIN taken b USING (codigoug, creditor, valor)
WHERE a.id < b.id AND a.codigo <> b.codigo AND dias <= 7
