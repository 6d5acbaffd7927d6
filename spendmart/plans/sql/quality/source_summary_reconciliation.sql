SELECT ano, destino, count(*) AS linhas, coalesce(sum(valor), 0)::DECIMAL(28, 2) AS total
FROM (
    SELECT c.ano, c.valor,
           CASE WHEN row_number() OVER (PARTITION BY id) > 1 THEN 'copia' WHEN c.codigoug IS NULL THEN 'sem_unidade'
                WHEN NOT is_posted THEN 'nao_contabilizado' WHEN issued IS NULL THEN 'sem_data'
                WHEN nature IS NULL THEN 'sem_natureza' ELSE 'no_resumo' END AS destino
    FROM empenhos JOIN coded_commitments c USING (id)
)
GROUP BY ALL
