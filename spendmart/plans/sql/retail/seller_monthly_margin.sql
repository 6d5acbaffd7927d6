WITH totals AS (
    SELECT date_trunc('month', data_venda)::DATE AS mes, id_vendedor, s.nome AS nome_vendedor,
           count(DISTINCT n.id) AS qtde_notas, sum(valor_venda_real)::DECIMAL(28, 2) AS receita,
           sum(valor_venda_real - valor_custo::DECIMAL(20, 2) * quantidade) AS lucro_bruto
    FROM item_nota_fiscal
    JOIN produto p ON p.id = id_produto
    JOIN nota_fiscal n ON n.id = id_nota_fiscal
    JOIN pessoa_fisica s ON s.id = id_vendedor
    WHERE quantidade IS NOT NULL AND valor_venda_real IS NOT NULL AND valor_custo IS NOT NULL AND data_venda IS NOT NULL
    GROUP BY ALL
)
SELECT *, lucro_bruto::DOUBLE / nullif(receita, 0)::DOUBLE AS margem,
       (rank() OVER (PARTITION BY mes ORDER BY lucro_bruto DESC))::INTEGER AS posicao
FROM totals
