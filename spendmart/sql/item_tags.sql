-- One row per classifier of each item.
SELECT id, place,
       TRY_CAST(regexp_extract(element ->> 'codigoTipoClassificador', '^[+-]?[0-9]+$') AS INTEGER) AS tag_type,
       element ->> 'nomeTipoClassificador' AS type_name,
       element ->> 'nomeClassificador' AS tag_name
FROM (SELECT id, place, unnest(own_tags) AS element FROM items)
