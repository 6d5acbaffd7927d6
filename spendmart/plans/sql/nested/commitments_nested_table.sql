WITH sized AS (
    SELECT id,
           CASE json_type(TRY_CAST(classificadores AS JSON))
               WHEN 'ARRAY' THEN json_array_length(classificadores) END AS n_tags,
           CASE json_type(TRY_CAST(itens AS JSON)) WHEN 'ARRAY' THEN json_array_length(itens) END AS n_items,
           CASE json_type(TRY_CAST(produto AS JSON)) WHEN 'ARRAY' THEN json_array_length(produto) END AS n_products
    FROM commitments
)
SELECT id, n_tags::INTEGER AS n_classificadores, n_items::INTEGER AS n_itens, n_products::INTEGER AS n_produtos,
       CASE n_tags WHEN 0 THEN [] ELSE (SELECT list(tag_type ORDER BY place) FROM tags t
           WHERE t.id = s.id) END AS tipos,
       (SELECT coalesce(sum(len(segments)), 0) FROM tags t WHERE t.id = s.id)::INTEGER AS n_segmentos,
       (SELECT count(*) FROM item_tags t WHERE t.id = s.id)::INTEGER AS n_classificadores_itens,
       (SELECT sum(amount) FROM items i WHERE i.id = s.id) AS soma_itens,
       (SELECT sum(total) FROM purchases p WHERE p.id = s.id) AS soma_produtos
FROM sized s
