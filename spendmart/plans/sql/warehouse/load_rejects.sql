WITH widths(tag_type, name_width, segment_widths) AS (
    VALUES (33, 20, [1, 1, 5, 5]), (28, 10, [1, 5]), (67, 60, [5, 15, 15, 5, 5, 10, 10])
), reasons(id, motivo) AS (
    SELECT id, 'json' FROM (SELECT id, unnest([classificadores, produto]) AS text FROM empenhos)
    WHERE text IS NOT NULL AND json_type(TRY_CAST(text AS JSON)) IS DISTINCT FROM 'ARRAY'
    UNION SELECT id, 'inteiro' FROM tags WHERE type_text IS NOT NULL AND tag_type IS NULL
    UNION SELECT id, 'inteiro' FROM purchases WHERE (element ->> 'id') IS NOT NULL AND product_id IS NULL
    UNION SELECT id, 'data' FROM dated_rows
    WHERE (dataemissao IS NOT NULL AND issued IS NULL) OR (datacontabilizacao <> 'NULL' AND posted IS NULL)
    UNION SELECT id, 'calendario' FROM dated_rows, (FROM issue_years)
    WHERE posted IS NOT NULL AND (year(posted) BETWEEN first_year AND last_year) IS NOT TRUE
    UNION SELECT id, 'obrigatorio' FROM dated_rows
    WHERE codigo IS NULL OR ano IS NULL OR (codigoug IS NOT NULL AND nomeug IS NULL)
        OR (creditor IS NOT NULL AND nomecredor IS NULL)
    UNION SELECT id, 'largura' FROM empenhos
    WHERE greatest(length(codigo), length(codigoug), length(codigocredor), length(modalidade), length(tipoalteracao),
                   length(codparcela)) > 20
       OR length(statusdocumento) > 30 OR greatest(length(nomeug), length(nomecredor)) > 200 OR ano NOT BETWEEN -32768
           AND 32767
    UNION SELECT id, 'largura' FROM purchases WHERE length(product_name) > 300 OR length(supply_unit) > 30
    UNION SELECT id, 'largura' FROM tags JOIN widths USING (tag_type), range(1, 8) levels(k)
    WHERE length(tag_name) > name_width OR length(segments[k]) > segment_widths[k]
)
SELECT id, motivo, codigo, codigoug, ano FROM reasons JOIN commitments USING (id)
