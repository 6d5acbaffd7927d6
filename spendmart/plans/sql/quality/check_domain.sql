SELECT regra, valor, count(*) AS violacoes
FROM (
    SELECT 'modalidade' AS regra, modalidade AS valor FROM empenhos
    WHERE modalidade NOT IN ('ORDINARIO', 'ESTIMATIVO', 'GLOBAL')
    UNION ALL SELECT 'statusdocumento', statusdocumento FROM empenhos
    WHERE statusdocumento NOT IN ('CONTABILIZADO', 'CANCELADO')
    UNION ALL SELECT 'tipoalteracao', tipoalteracao FROM empenhos WHERE tipoalteracao NOT IN ('NENHUMA', 'ANULACAO')
    UNION ALL SELECT 'codigocredor', creditor FROM dated_rows
    WHERE len(regexp_extract_all(creditor, '[0-9]')) NOT IN (11, 14)
    UNION ALL SELECT 'ano', ano::TEXT FROM empenhos, (FROM issue_years) WHERE ano NOT BETWEEN first_year AND last_year
)
GROUP BY ALL
