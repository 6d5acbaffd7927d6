WITH batched AS (
    SELECT id, codigoug, creditor, CASE WHEN ano < 2020 THEN 1 WHEN ano <= 2022 THEN 2 ELSE 3 END AS lote,
           id IN (SELECT id FROM load_rejects) AS unfit
    FROM commitments
), accepted AS (
    SELECT * FROM batched QUALIFY NOT bool_or(unfit) OVER (PARTITION BY lote)
)
SELECT n.lote, count(id) AS empenhos, count(*) FILTER (unfit) AS invalidos, count(*) FILTER (unfit) = 0 AS aceito,
       (SELECT count(codigoug) FROM accepted a WHERE a.lote <= n.lote) AS fatos,
       (SELECT count(DISTINCT creditor) FROM accepted a WHERE a.lote <= n.lote) AS credores,
       (SELECT count(DISTINCT codigoug) FROM accepted a WHERE a.lote <= n.lote) AS unidades
FROM unnest([1, 2, 3]) n(lote) LEFT JOIN batched b ON b.lote = n.lote
GROUP BY n.lote
