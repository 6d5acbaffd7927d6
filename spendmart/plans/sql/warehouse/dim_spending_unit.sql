SELECT codigo AS codigo_ug, titulo AS nome_ug, sigla AS sigla_ug, tipoug AS tipo_ug, nomepoder AS poder,
       NULL::TEXT AS orgao_superior, nomemunicipio AS municipio
FROM unidade_gestora
WHERE codigo IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY codigo ORDER BY ano DESC, titulo DESC, sigla DESC, tipoug DESC, nomepoder DESC, nomemunicipio DESC
)
UNION ALL BY NAME
SELECT codigoug AS codigo_ug, first(nomeug ORDER BY e.ano DESC, nomeug DESC) AS nome_ug
FROM empenhos e ANTI JOIN unidade_gestora u ON u.codigo = e.codigoug
WHERE codigoug IS NOT NULL
GROUP BY ALL
