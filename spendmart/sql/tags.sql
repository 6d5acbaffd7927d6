-- One row per classifier of each commitment.
SELECT id, (place - 1)::INTEGER AS place,
       element ->> 'codigoTipoClassificador' AS type_text,
       TRY_CAST(regexp_extract(type_text, '^[+-]?[0-9]+$') AS INTEGER) AS tag_type,
       element ->> 'nomeTipoClassificador' AS type_name,
       element ->> 'nomeClassificador' AS tag_name,
       json_extract_string(element, '$.valoresClassificador[*]') AS segments
FROM (
    SELECT id, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM (SELECT id, json_extract(TRY_CAST(classificadores AS JSON), '$[*]') AS elements FROM commitments)
)
