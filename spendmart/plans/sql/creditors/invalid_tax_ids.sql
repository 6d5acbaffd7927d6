WITH ids AS (
    SELECT *, regexp_extract_all(creditor, '[0-9]')::INTEGER[] AS d,
           if(len(d) = 11, [11, 10, 9, 8, 7, 6, 5, 4, 3, 2], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]) AS weights,
           list_sum([d[k] * weights[k + 1] FOR k IN range(1, len(d) - 1)]) * 10 % 11 % 10 AS first_check,
           list_sum([d[k] * weights[k] FOR k IN range(1, len(d))]) * 10 % 11 % 10 AS second_check
    FROM commitments
    WHERE is_posted AND codigoug IS NOT NULL AND creditor IS NOT NULL
)
SELECT codigoug AS codigo_ug, creditor AS documento, count(*) AS qtd_empenhos,
       sum(valor)::DECIMAL(28, 2) AS total_empenhado
FROM ids
WHERE len(d) NOT IN (11, 14) OR list_unique(d) = 1 OR d[-2] <> first_check OR d[-1] <> second_check
GROUP BY ALL
