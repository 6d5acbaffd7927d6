WITH offers AS (
    SELECT *, if(ano <= 2022, 1, 2) AS stage
    FROM (
        SELECT *, true AS registered FROM unidade_gestora
        UNION ALL BY NAME
        SELECT codigoug AS codigo, ano, nomeug AS titulo FROM empenhos
    )
    WHERE codigo IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY codigo, stage
        ORDER BY registered DESC, ano DESC, titulo DESC, sigla DESC, tipoug DESC, nomepoder DESC, nomemunicipio DESC
    )
)
SELECT codigo AS codigo_ug, last(titulo ORDER BY stage) AS nome_ug, arg_max(sigla, stage) AS sigla_ug,
       arg_max(tipoug, stage) AS tipo_ug, arg_max(nomepoder, stage) AS poder,
       arg_max(nomemunicipio, stage) AS municipio, ['mantido', 'inserido', 'atualizado'][bit_or(stage)] AS acao
FROM offers
GROUP BY codigo
