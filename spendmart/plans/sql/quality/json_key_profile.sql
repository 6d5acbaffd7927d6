WITH texts AS (
    SELECT id, ano, unnest(['classificadores', 'itens', 'produto']) AS coluna,
           unnest([classificadores, itens, produto]) AS text
    FROM commitments
), members AS (
    SELECT *, unnest(list_distinct(json_keys(element))) AS chave
    FROM (SELECT id, ano, coluna, unnest(json_extract(TRY_CAST(text AS JSON), '$[*]')) AS element FROM texts)
)
SELECT coluna, chave,
       CASE json_type(element, '/' || chave) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS tipo,
       count(*) AS ocorrencias, count(DISTINCT id) AS empenhos, min(ano) AS primeiro_ano, max(ano) AS ultimo_ano
FROM members
GROUP BY ALL
