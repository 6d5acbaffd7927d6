WITH revenue AS (
    SELECT p.id AS id_produto, coalesce(sum(valor_venda_real), 0)::DECIMAL(28, 2) AS receita
    FROM produto p LEFT JOIN item_nota_fiscal l ON l.id_produto = p.id
    GROUP BY p.id
), ranked AS (
    SELECT *, row_number() OVER best AS posicao, sum(receita) OVER best AS so_far, sum(receita) OVER () AS total
    FROM revenue
    WHERE receita > 0
    WINDOW best AS (ORDER BY receita DESC, id_produto)
)
SELECT id_produto, receita, posicao, so_far::DOUBLE / total::DOUBLE AS fatia_acumulada,
       CASE WHEN (so_far - receita) * 100 < total * 80 THEN 'A'
            WHEN (so_far - receita) * 100 < total * 95 THEN 'B' ELSE 'C' END AS classe
FROM ranked
UNION ALL
SELECT id_produto, receita, NULL, NULL, 'sem_receita' FROM revenue WHERE receita <= 0
