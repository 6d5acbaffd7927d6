SELECT tag_name AS codigo_fonte, segments[1] AS tipo_fonte, segments[2] AS subtipo_fonte,
       coalesce(MAP {'1': 'Recursos Ordinários', '2': 'Recursos Vinculados', '3': 'Recursos Próprios Estaduais',
                     '5': 'Recursos Próprios', '6': 'Recursos Vinculados Estaduais', '7': 'Transferências Federais',
                     '8': 'Operações de Crédito'}[segments[1]], 'Outros Recursos') AS descricao_fonte
FROM tags
WHERE tag_type = 28 AND tag_name IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY tag_name ORDER BY segments[1] DESC, segments[2] DESC)
