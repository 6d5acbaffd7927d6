SELECT type_text AS texto, count(*) AS ocorrencias, tag_type AS cod_tipo FROM empenhos JOIN tags USING (id) GROUP BY ALL
