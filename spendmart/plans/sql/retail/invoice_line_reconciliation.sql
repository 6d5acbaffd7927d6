SELECT coalesce(n.id, l.id_nota_fiscal) AS id_nota_fiscal,
       CASE WHEN n.id IS NULL THEN 'sem_nota'
            WHEN count(l.present) = 0 THEN 'sem_itens'
            WHEN n.valor IS NULL OR bool_or(valor_venda_real IS NULL) THEN 'valor_nulo'
            WHEN n.valor <> sum(valor_venda_real) THEN 'divergente' END AS problema,
       count(l.present) AS qtde_itens, n.valor AS valor_nota, sum(valor_venda_real)::DECIMAL(28, 2) AS soma_itens,
       (n.valor - sum(valor_venda_real))::DECIMAL(28, 2) AS diferenca
FROM nota_fiscal n FULL JOIN (SELECT *, true AS present FROM item_nota_fiscal) l ON l.id_nota_fiscal = n.id
GROUP BY n.id, l.id_nota_fiscal, n.valor
HAVING problema IS NOT NULL
