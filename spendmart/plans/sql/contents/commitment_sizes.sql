SELECT n_itens, n_produtos, count(*) AS qtd_empenhos FROM commitments_nested_table GROUP BY ALL
