SELECT ano, entregas, count(DISTINCT id) AS qtd_empenhos
FROM (SELECT id, ano, count(*) OVER (PARTITION BY id) AS entregas FROM empenhos)
GROUP BY ALL
