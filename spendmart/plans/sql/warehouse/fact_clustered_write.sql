SELECT TRY_CAST(ano AS SMALLINT) AS ano_exercicio, statusdocumento AS status_documento, codigoug AS codigo_ug,
       count(*) AS fatos, sum(valor)::DECIMAL(28, 2) AS total_empenhado,
       strftime(min(issued), '%Y%m%d')::INTEGER AS primeira_emissao,
       strftime(max(issued), '%Y%m%d')::INTEGER AS ultima_emissao
FROM commitments
WHERE codigoug IS NOT NULL
GROUP BY ALL
