SELECT id AS id_empenho_origem, strftime(issued, '%Y%m%d')::INTEGER AS sk_tempo_emissao,
       strftime(posted, '%Y%m%d')::INTEGER AS sk_tempo_contabilizacao, codigoug AS codigo_ug, creditor AS documento,
       nature AS codigo_natureza, funding AS codigo_fonte, programme AS codigo_programa, id_produto_origem,
       codigo AS codigo_empenho, modalidade, statusdocumento AS status_documento, tipoalteracao AS tipo_alteracao,
       codparcela AS cod_parcela, valor AS valor_empenhado, TRY_CAST(ano AS SMALLINT) AS ano_exercicio
FROM coded_commitments
LEFT JOIN (SELECT id, min(product_id) AS lowest FROM purchases GROUP BY id) USING (id)
LEFT JOIN dim_product ON id_produto_origem = lowest
WHERE codigoug IS NOT NULL
