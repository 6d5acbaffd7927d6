SELECT d.ano, semestre, poder, descricao_fonte, count(*) AS qtd_empenhos, sum(valor)::DECIMAL(28, 2) AS total_empenhado
FROM coded_commitments
JOIN dim_calendar d ON data_completa = issued
JOIN dim_spending_unit ON codigo_ug = codigoug
JOIN dim_funding_source ON codigo_fonte = funding
WHERE is_posted
GROUP BY ALL
