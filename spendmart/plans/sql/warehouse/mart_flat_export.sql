SELECT id_empenho_origem, ano_exercicio, valor_empenhado,
       issue.data_completa AS data_emissao, issue.trimestre AS trimestre_emissao,
       posting.data_completa AS data_contabilizacao, posting.flag_fds AS flag_fds_contabilizacao,
       nome_ug, poder, nome_credor, tipo_pessoa, descricao_grupo, descricao_fonte, funcao, nome_produto
FROM fact_commitment
LEFT JOIN dim_calendar issue ON issue.sk_tempo = sk_tempo_emissao
LEFT JOIN dim_calendar posting ON posting.sk_tempo = sk_tempo_contabilizacao
LEFT JOIN dim_spending_unit USING (codigo_ug)
LEFT JOIN dim_creditor USING (documento)
LEFT JOIN dim_expense_nature USING (codigo_natureza)
LEFT JOIN dim_funding_source USING (codigo_fonte)
LEFT JOIN dim_work_programme USING (codigo_programa)
LEFT JOIN dim_product USING (id_produto_origem)
