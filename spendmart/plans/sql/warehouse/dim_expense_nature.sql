SELECT tag_name AS codigo_natureza, segments[1] AS categoria, segments[2] AS grupo, segments[3] AS modalidade_aplicacao,
       segments[4] AS elemento,
       MAP {'3': 'Despesas Correntes', '4': 'Despesas de Capital',
           '9': 'Reserva de Contingência'}[segments[1]] AS descricao_categoria,
       MAP {'1': 'Pessoal e Encargos Sociais', '2': 'Juros e Encargos da Dívida', '3': 'Outras Despesas Correntes',
            '4': 'Investimentos', '5': 'Inversões Financeiras',
            '6': 'Amortização da Dívida'}[segments[2]] AS descricao_grupo,
       NULL::TEXT AS descricao_elemento
FROM tags
WHERE tag_type = 33 AND tag_name IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY tag_name
    ORDER BY segments[1] DESC, segments[2] DESC, segments[3] DESC, segments[4] DESC)
