SELECT 'empenhos' AS tabela, 17 AS colunas, count(*) AS linhas FROM empenhos
UNION ALL SELECT 'unidade_gestora', 7, count(*) FROM unidade_gestora
UNION ALL SELECT 'ordem_bancaria_orcamentaria', 8, count(*) FROM ordem_bancaria_orcamentaria
UNION ALL SELECT 'compra_direta', 10, count(*) FROM compra_direta
UNION ALL SELECT 'nota_fiscal', 7, count(*) FROM nota_fiscal
UNION ALL SELECT 'item_nota_fiscal', 5, count(*) FROM item_nota_fiscal
UNION ALL SELECT 'produto', 5, count(*) FROM produto
UNION ALL SELECT 'pessoa_fisica', 2, count(*) FROM pessoa_fisica
UNION ALL SELECT 'endereco', 2, count(*) FROM endereco
UNION ALL SELECT 'categoria', 2, count(*) FROM categoria
UNION ALL SELECT 'bairro', 2, count(*) FROM bairro
UNION ALL SELECT 'cidade', 3, count(*) FROM cidade
UNION ALL SELECT 'estado', 2, count(*) FROM estado
