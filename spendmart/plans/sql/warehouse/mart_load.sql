WITH fit_tags AS (SELECT * FROM tags SEMI JOIN fit_commitments USING (id)),
units AS (
    SELECT codigoug FROM fit_commitments
    UNION
    SELECT codigo FROM unidade_gestora
    WHERE length(codigo) <= 20 AND length(titulo) <= 200
      AND (length(sigla) > 30 OR length(tipoug) > 50 OR length(nomepoder) > 50
          OR length(nomemunicipio) > 100) IS NOT TRUE
)
SELECT tabela, linhas
FROM (
    SELECT (SELECT count(*) FROM dim_calendar) AS dim_tempo,
           (SELECT count(codigoug) FROM units) AS dim_unidade_gestora,
           count(DISTINCT creditor) AS dim_credor,
           (SELECT count(DISTINCT tag_name) FROM fit_tags WHERE tag_type = 33) AS dim_natureza_despesa,
           (SELECT count(DISTINCT tag_name) FROM fit_tags WHERE tag_type = 28) AS dim_fonte_recurso,
           (SELECT count(DISTINCT tag_name) FROM fit_tags WHERE tag_type = 67) AS dim_programa_trabalho,
           (SELECT count(DISTINCT product_id) FROM purchases SEMI JOIN fit_commitments USING (id)
            WHERE product_name IS NOT NULL) AS dim_produto,
           count(codigoug) AS fato_empenho,
           count(DISTINCT (date_trunc('month', issued), codigoug, nature))
               FILTER (is_posted AND issued IS NOT NULL AND codigoug IS NOT NULL
                   AND nature IS NOT NULL) AS mv_empenho_ug_mes
    FROM fit_commitments
) UNPIVOT (linhas FOR tabela IN (COLUMNS(*)))
