SELECT *, (valor_bruto - valor_anulado)::DECIMAL(28, 2) AS valor_liquido,
       valor_anulado::DOUBLE / nullif(valor_bruto, 0)::DOUBLE AS taxa_anulacao
FROM (
    SELECT codigoug AS codigo_ug, ano, nature AS codigo_natureza, count(*) FILTER (annuls) AS qtd_anulacoes,
           coalesce(sum(valor) FILTER (NOT annuls), 0)::DECIMAL(28, 2) AS valor_bruto,
           coalesce(sum(valor) FILTER (annuls), 0)::DECIMAL(28, 2) AS valor_anulado
    FROM coded_commitments
    WHERE is_posted AND codigoug IS NOT NULL
    GROUP BY ALL
)
