WITH shares AS (
    SELECT codigoug AS codigo_ug, ano, creditor, sum(valor) AS amount,
           sum(sum(valor)) OVER (PARTITION BY codigoug, ano) AS total,
           sum(sum(valor)) OVER largest_first AS so_far, row_number() OVER largest_first AS place
    FROM commitments
    WHERE is_posted AND codigoug IS NOT NULL AND valor > 0 AND creditor IS NOT NULL
    GROUP BY codigoug, ano, creditor
    WINDOW largest_first AS (PARTITION BY codigoug, ano ORDER BY sum(valor) DESC, creditor)
)
SELECT codigo_ug, ano, count(*) AS qtd_credores, sum(amount)::DECIMAL(28, 2) AS total_empenhado,
       max(amount / total) AS maior_fatia, sum((amount / total) ^ 2) AS indice_hhi,
       min(place) FILTER (so_far * 5 >= total * 4) AS credores_80,
       coalesce(sum(amount) FILTER (len(regexp_extract_all(creditor, '[0-9]')) = 11), 0)
           / sum(amount) AS fatia_pessoa_fisica
FROM shares
GROUP BY ALL
