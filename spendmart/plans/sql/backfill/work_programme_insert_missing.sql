SELECT tag_name AS codigo_programa, segments[1] AS esfera, segments[2] AS orgao, segments[3] AS unidade_orcamentaria,
       segments[4] AS funcao, segments[5] AS subfuncao, segments[6] AS programa, segments[7] AS acao,
       if(ano <= 2022, 1, 2) AS lote
FROM tags JOIN commitments USING (id)
WHERE tag_type = 67 AND tag_name IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY tag_name
    ORDER BY lote, esfera DESC, orgao DESC, unidade_orcamentaria DESC, funcao DESC, subfuncao DESC, programa DESC,
        acao DESC
)
