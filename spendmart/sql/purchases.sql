-- One row per product of each commitment.
SELECT id, (place - 1)::INTEGER AS place, element,
       TRY_CAST(regexp_extract(element ->> 'id', '^[+-]?[0-9]+$') AS INTEGER) AS product_id,
       element ->> 'nomeProdutoGenerico' AS product_name,
       element ->> 'descricaoProdutoGenerico' AS description,
       element ->> 'unidadeFornecimentoGenerico' AS supply_unit,
       TRY_CAST(element ->> 'quantidade' AS DECIMAL(28, 8)) AS quantity,
       TRY_CAST(element ->> 'precoUnitario' AS DECIMAL(28, 8)) AS price,
       TRY_CAST(element ->> 'precoTotal' AS DECIMAL(28, 8)) AS total
FROM (
    SELECT id, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM (SELECT id, json_extract(TRY_CAST(produto AS JSON), '$[*]') AS elements FROM commitments)
)
