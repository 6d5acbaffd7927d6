SELECT 'empenhos' AS tabela, 'codigoug,ano' AS regra, count(*) AS verificadas,
       count(*) FILTER (NOT EXISTS (FROM unidade_gestora u WHERE u.codigo = e.codigoug AND u.ano = e.ano)) AS violacoes
FROM empenhos e WHERE codigoug IS NOT NULL AND ano IS NOT NULL
UNION ALL
SELECT 'empenhos', 'datacontabilizacao', count(posted),
       count(posted) FILTER ((year(posted) BETWEEN first_year AND last_year) IS NOT TRUE)
FROM dated_rows, (FROM issue_years)
UNION ALL
SELECT 'ordem_bancaria_orcamentaria', 'codigone,codigoug', count(*),
       count(*) FILTER (NOT EXISTS (FROM empenhos e WHERE e.codigo = o.codigone AND e.codigoug = o.codigoug))
FROM ordem_bancaria_orcamentaria o WHERE codigone IS NOT NULL AND codigoug IS NOT NULL
UNION ALL
SELECT 'nota_fiscal', 'id_cliente', count(id_cliente),
       count(id_cliente) FILTER (id_cliente NOT IN (SELECT id FROM pessoa_fisica))
FROM nota_fiscal
UNION ALL
SELECT 'nota_fiscal', 'id_vendedor', count(id_vendedor),
       count(id_vendedor) FILTER (id_vendedor NOT IN (SELECT id FROM pessoa_fisica))
FROM nota_fiscal
UNION ALL
SELECT 'item_nota_fiscal', 'id_produto', count(id_produto),
       count(id_produto) FILTER (id_produto NOT IN (SELECT id FROM produto))
FROM item_nota_fiscal
UNION ALL
SELECT 'item_nota_fiscal', 'id_nota_fiscal', count(id_nota_fiscal),
       count(id_nota_fiscal) FILTER (id_nota_fiscal NOT IN (SELECT id FROM nota_fiscal))
FROM item_nota_fiscal
UNION ALL
SELECT 'produto', 'id_categoria', count(id_categoria),
       count(id_categoria) FILTER (id_categoria NOT IN (SELECT id FROM categoria))
FROM produto
