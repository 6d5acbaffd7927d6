SELECT coluna, CASE WHEN coluna LIKE 'nome%' THEN 200 WHEN coluna = 'statusdocumento' THEN 30 ELSE 20 END AS limite,
       maior
FROM (
    SELECT max(length(COLUMNS('^(codigo|nome|modalidade|statusdocumento|tipoalteracao|codparcela)')))::INTEGER
    FROM empenhos
) UNPIVOT INCLUDE NULLS (maior FOR coluna IN (COLUMNS(*)))
