SELECT codigoug AS codigo_ug, ano,
       (row_number() OVER (PARTITION BY codigoug, ano ORDER BY sum(valor) DESC, documento))::INTEGER AS posicao,
       documento, nome_credor, count(*) AS qtd_empenhos, sum(valor)::DECIMAL(28, 2) AS total_empenhado
FROM commitments JOIN dim_creditor ON documento = creditor
WHERE is_posted AND codigoug IS NOT NULL AND valor IS NOT NULL
GROUP BY codigoug, ano, documento, nome_credor
QUALIFY posicao <= 10
