WITH docs AS (
    SELECT codigoug, codigo, min(ano) AS ano, coalesce(sum(valor), 0) AS committed
    FROM commitments
    WHERE is_posted AND NOT annuls AND codigoug IS NOT NULL AND codigo IS NOT NULL AND ano IS NOT NULL
    GROUP BY 1, 2
), settled AS (
    SELECT d.*, coalesce(sum(p.valor) FILTER (year(p.issued) <= d.ano), 0) AS in_time,
           coalesce(sum(p.valor) FILTER (year(p.issued) > d.ano), 0) AS later
    FROM docs d LEFT JOIN payments p ON p.is_posted AND p.codigoug = d.codigoug AND p.codigone = d.codigo
    GROUP BY ALL
)
SELECT codigoug AS codigo_ug, ano, count(*) AS documentos, sum(committed)::DECIMAL(28, 2) AS valor_empenhado,
       sum(in_time)::DECIMAL(28, 2) AS pago_no_ano, sum(later)::DECIMAL(28, 2) AS pago_depois,
       sum(greatest(committed - in_time - later, 0))::DECIMAL(28, 2) AS a_pagar
FROM settled
GROUP BY ALL
