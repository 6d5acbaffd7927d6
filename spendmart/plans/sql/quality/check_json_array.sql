WITH texts AS (
    SELECT id, unnest(['classificadores', 'itens', 'produto']) AS coluna,
           unnest([classificadores, itens, produto]) AS text
    FROM empenhos
), forms AS (
    SELECT id, coluna,
           CASE WHEN text IS NULL THEN 'nulo' WHEN NOT json_valid(text) THEN 'malformado'
                WHEN json_type(text) <> 'ARRAY' THEN 'outro_json'
                WHEN json_array_length(text) = 0 THEN 'vazio' ELSE 'lista' END AS forma
    FROM texts
)
SELECT coluna, forma, count(id) AS linhas, min(id) AS menor_id, forma IN ('outro_json', 'malformado') AS violacao
FROM (SELECT * FROM unnest(['classificadores', 'itens', 'produto']) c(coluna),
                    unnest(['nulo', 'vazio', 'lista', 'outro_json', 'malformado']) f(forma))
LEFT JOIN forms USING (coluna, forma)
GROUP BY coluna, forma
