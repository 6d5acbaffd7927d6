SELECT codigoug, strftime(issued, '%Y%m%d')::INTEGER AS sk_tempo, count(*) AS qtd_empenhos,
       sum(valor)::DECIMAL(28, 2) AS total
FROM posted_commitments
GROUP BY ALL
