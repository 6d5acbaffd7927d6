SELECT tag_type AS cod_tipo, type_name AS nome_tipo, min(ano) AS primeiro_ano, max(ano) AS ultimo_ano
FROM tags JOIN commitments USING (id)
GROUP BY ALL
