SELECT codigoug, dia_semana, count(*) AS qtd_empenhos, sum(valor)::DECIMAL(28, 2) AS total
FROM posted_commitments JOIN dim_calendar ON data_completa = issued
GROUP BY ALL
