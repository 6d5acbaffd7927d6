SELECT codigoug, codigocredor, nomecredor FROM dated_rows
WHERE codigoug IS NOT NULL AND creditor IS NOT NULL GROUP BY ALL
