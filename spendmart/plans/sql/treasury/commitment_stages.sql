SELECT ano,
       CASE WHEN statusdocumento = 'CANCELADO' THEN 'cancelado' WHEN annuls THEN 'anulacao'
            WHEN is_posted THEN if(posted IS NULL, 'sem_data_contabil', 'contabilizado') END AS etapa,
       count(*) AS qtd_empenhos, sum(valor)::DECIMAL(28, 2) AS total
FROM commitments
GROUP BY ALL
