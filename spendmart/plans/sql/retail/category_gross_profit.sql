WITH lines AS (
    SELECT c.descricao, quantidade, valor_venda_real - valor_custo::DECIMAL(20, 2) * quantidade AS profit
    FROM categoria c, produto p, item_nota_fiscal
    WHERE c.id = id_categoria AND p.id = id_produto
)
SELECT descricao AS categoria, sum(quantidade)::DECIMAL(28, 2) AS quantidade_vendida, sum(profit) AS lucro_bruto
FROM lines
GROUP BY ALL
HAVING lucro_bruto > 500
