SELECT nivel::INTEGER AS nivel, segmento, count(DISTINCT id) AS qtd_empenhos
FROM (SELECT id, unnest(segments) AS segmento, generate_subscripts(segments, 1) AS nivel FROM tags WHERE tag_type = 67)
GROUP BY ALL
