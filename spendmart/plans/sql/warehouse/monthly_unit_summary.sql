SELECT d.ano, mes_num, mes_nome, trimestre, codigo_ug, nome_ug, nature AS codigo_natureza, count(*) AS qtd_empenhos,
       sum(valor)::DECIMAL(28, 2) AS total_empenhado, sum(valor)::DOUBLE / count(valor) AS media_valor,
       min(valor) AS menor_valor, max(valor) AS maior_valor
FROM coded_commitments JOIN dim_calendar d ON data_completa = issued JOIN dim_spending_unit ON codigo_ug = codigoug
WHERE is_posted AND nature IS NOT NULL
GROUP BY ALL
