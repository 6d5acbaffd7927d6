SELECT codigoug, issued AS emissao, nomeug
FROM commitments
WHERE codigoug IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY codigoug ORDER BY issued DESC NULLS LAST, nomeug DESC NULLS LAST)
