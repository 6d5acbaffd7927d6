WITH keys(tabela, regra, parts) AS (
    SELECT 'empenhos', 'id', list([id::TEXT]) FROM empenhos
    UNION ALL SELECT 'empenhos', 'codigoug,codigo,codparcela', list([codigoug, codigo, codparcela]) FROM empenhos
    UNION ALL SELECT 'unidade_gestora', 'codigo,ano', list([codigo, ano::TEXT]) FROM unidade_gestora
    UNION ALL SELECT 'ordem_bancaria_orcamentaria', 'id', list([id::TEXT]) FROM ordem_bancaria_orcamentaria
    UNION ALL SELECT 'nota_fiscal', 'numero_nf', list([numero_nf::TEXT]) FROM nota_fiscal
    UNION ALL SELECT 'endereco', 'id_pessoa,id_bairro', list([id_pessoa::TEXT, id_bairro::TEXT]) FROM endereco
), counted AS (
    SELECT tabela, regra, key, count(*) AS n
    FROM (SELECT tabela, regra, unnest(parts) AS key FROM keys)
    WHERE list_count(key) = len(key)
    GROUP BY ALL
)
SELECT tabela, regra, coalesce(sum(n), 0)::BIGINT AS verificadas, count(*) FILTER (n > 1) AS chaves_repetidas,
       coalesce(sum(n - 1), 0)::BIGINT AS violacoes
FROM (SELECT tabela, regra FROM keys) LEFT JOIN counted USING (tabela, regra)
GROUP BY ALL
