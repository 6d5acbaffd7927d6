SELECT regra, violacoes
FROM (
    SELECT count(dataemissao) - count(issued) AS dataemissao,
           count(nullif(datacontabilizacao, 'NULL')) - count(posted) AS datacontabilizacao,
           count(ano) - count(TRY_CAST(ano AS SMALLINT)) AS ano,
           count(*) FILTER (length(codigo) > 20) AS codigo,
           count(*) FILTER (length(codigoug) > 20) AS codigoug,
           count(*) FILTER (length(codigocredor) > 20) AS codigocredor,
           count(*) FILTER (length(modalidade) > 20) AS modalidade,
           count(*) FILTER (length(tipoalteracao) > 20) AS tipoalteracao,
           count(*) FILTER (length(codparcela) > 20) AS codparcela,
           count(*) FILTER (length(statusdocumento) > 30) AS statusdocumento,
           count(*) FILTER (length(nomeug) > 200) AS nomeug,
           count(*) FILTER (length(nomecredor) > 200) AS nomecredor
    FROM dated_rows
) UNPIVOT (violacoes FOR regra IN (COLUMNS(*)))
UNION ALL SELECT 'classificadores.codigoTipoClassificador', count(type_text) - count(tag_type)
FROM empenhos JOIN tags USING (id)
UNION ALL SELECT 'itens.valor', count(amount_text) - count(amount) FROM empenhos JOIN items USING (id)
UNION ALL SELECT 'produto.id', count(element ->> 'id') - count(product_id) FROM empenhos JOIN purchases USING (id)
UNION ALL SELECT 'produto.quantidade', count(element ->> 'quantidade') - count(quantity)
FROM empenhos JOIN purchases USING (id)
UNION ALL SELECT 'produto.precoUnitario', count(element ->> 'precoUnitario') - count(price)
FROM empenhos JOIN purchases USING (id)
UNION ALL SELECT 'produto.precoTotal', count(element ->> 'precoTotal') - count(total)
FROM empenhos JOIN purchases USING (id)
