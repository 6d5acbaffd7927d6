SELECT 'product_catalog' AS tabela, count(*) AS linhas, sum(venda_produto)::DECIMAL(38, 4) AS total FROM product_catalog
UNION ALL SELECT 'invoice_statement', count(*), NULL FROM invoice_statement
UNION ALL SELECT 'seller_ranking', count(*), sum(valor_total_vendido)::DECIMAL(38, 4) FROM seller_ranking
UNION ALL SELECT 'category_gross_profit', count(*), sum(lucro_bruto)::DECIMAL(38, 4) FROM category_gross_profit
UNION ALL SELECT 'customers_by_city', count(*), sum(qtde_clientes)::DECIMAL(38, 4) FROM customers_by_city
UNION ALL
SELECT tabela, linhas, (
    SELECT sum(valor)::DECIMAL(38, 4) FROM fit_commitments
    WHERE codigoug IS NOT NULL AND (tabela = 'fato_empenho'
        OR tabela = 'mv_empenho_ug_mes' AND is_posted AND issued IS NOT NULL AND nature IS NOT NULL)
)
FROM mart_load
