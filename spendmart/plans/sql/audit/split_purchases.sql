SELECT codigoug, ano, codigocredor, codigo_natureza, count(*) AS compras, sum(amount)::DECIMAL(28, 2) AS total,
       max(amount)::DECIMAL(28, 2) AS maior
FROM (
    SELECT codigoug, ano, creditor AS codigocredor, nature AS codigo_natureza, codigo, sum(valor) AS amount
    FROM coded_commitments
    WHERE is_posted AND NOT annuls AND valor > 0
    GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL AND amount <= 50000
GROUP BY ALL
HAVING total > 50000
