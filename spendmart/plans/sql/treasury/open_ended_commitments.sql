SELECT id, codigoug, codigo, modalidade, valor FROM commitments
WHERE is_posted AND modalidade IN ('ESTIMATIVO', 'GLOBAL')
