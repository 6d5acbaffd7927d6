-- Every delivered commitment row, copies too, with its dates and creditor read.
SELECT *,
       TRY_CAST(regexp_extract(dataemissao, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS issued,
       TRY_CAST(regexp_extract(datacontabilizacao, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS posted,
       coalesce(statusdocumento = 'CONTABILIZADO', false) AS is_posted,
       coalesce(tipoalteracao = 'ANULACAO', false) AS annuls,
       nullif(codigocredor, 'NULL') AS creditor
FROM empenhos
