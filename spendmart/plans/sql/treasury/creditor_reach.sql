SELECT creditor AS documento, count(DISTINCT codigoug) AS qtd_unidades, count(DISTINCT ano) AS qtd_anos
FROM commitments
WHERE creditor IS NOT NULL
GROUP BY ALL
