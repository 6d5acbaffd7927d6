-- One row per payment id.
SELECT DISTINCT *,
       TRY_CAST(regexp_extract(dataemissao, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS issued,
       coalesce(statusdocumento = 'CONTABILIZADO', false) AS is_posted
FROM ordem_bancaria_orcamentaria
