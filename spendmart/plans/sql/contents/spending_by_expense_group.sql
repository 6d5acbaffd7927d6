SELECT ano,
       MAP {'1': 'Pessoal e Encargos Sociais', '2': 'Juros e Encargos da Dívida', '3': 'Outras Despesas Correntes',
            '4': 'Investimentos', '5': 'Inversões Financeiras',
            '6': 'Amortização da Dívida'}[split_part(nature, '.', 2)] AS descricao_grupo,
       count(*) AS qtd_empenhos, sum(valor)::DECIMAL(28, 2) AS total
FROM coded_commitments
WHERE is_posted
GROUP BY ALL
