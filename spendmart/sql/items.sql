-- One row per item of each commitment.
SELECT id, place,
       element ->> 'valor' AS amount_text,
       TRY_CAST(amount_text AS DECIMAL(28, 8)) AS amount,
       element ->> 'classificadoresStr' AS tag_summary,
       json_extract(element, '$.classificadores[*]') AS own_tags
FROM (
    SELECT id, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM (SELECT id, json_extract(TRY_CAST(itens AS JSON), '$[*]') AS elements FROM commitments)
)
