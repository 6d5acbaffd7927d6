WITH RECURSIVE entries AS (
    SELECT DISTINCT id_nota_fiscal AS basket, id_produto AS item
    FROM item_nota_fiscal
    WHERE quantidade > 0 AND id_nota_fiscal IS NOT NULL AND id_produto IS NOT NULL
), weighted AS (
    SELECT *, (SELECT count(DISTINCT basket) FROM entries) AS n, count(*) OVER (PARTITION BY item) AS cestas
    FROM entries
), grown AS (
    SELECT basket, [item] AS produtos, n, cestas, cestas / n AS by_chance FROM weighted
    UNION ALL
    SELECT basket, list_append(produtos, item), g.n, count(*) OVER (PARTITION BY produtos, item),
           by_chance * w.cestas / w.n
    FROM grown g JOIN weighted w USING (basket)
    WHERE g.cestas >= 5 AND len(produtos) < 4 AND item > produtos[-1]
)
SELECT DISTINCT produtos, len(produtos)::INTEGER AS tamanho, cestas, cestas / n AS suporte,
       cestas / n / by_chance AS lift
FROM grown
WHERE cestas >= 5 AND len(produtos) > 1
