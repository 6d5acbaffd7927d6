WITH tagged AS (
    SELECT *, count(*) OVER (PARTITION BY tag_type, tag_name) AS uses, count(DISTINCT id) OVER () AS n
    FROM (SELECT DISTINCT id, tag_type, tag_name FROM tags WHERE tag_type IS NOT NULL AND tag_name IS NOT NULL)
)
SELECT a.tag_type AS tipo_a, a.tag_name AS valor_a, b.tag_type AS tipo_b, b.tag_name AS valor_b,
       count(*) AS qtd_ambos, a.uses AS qtd_a, b.uses AS qtd_b, count(*) * max(a.n) / (a.uses * b.uses) AS lift
FROM tagged a JOIN tagged b ON a.id = b.id AND a.tag_type < b.tag_type
GROUP BY 1, 2, 3, 4, 6, 7
HAVING count(*) * 100 >= max(a.n)
