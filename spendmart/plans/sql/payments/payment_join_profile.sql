WITH e AS (SELECT row_number() OVER () AS l, codigo, codigoug, ano FROM empenhos),
o AS (SELECT row_number() OVER () AS r, codigone AS codigo, codigoug FROM ordem_bancaria_orcamentaria),
matched AS (SELECT row_number() OVER () AS l, codigoug, ano FROM e JOIN o USING (codigo, codigoug)),
u AS (SELECT row_number() OVER () AS r, codigo AS codigoug, ano FROM unidade_gestora),
joined AS (
    SELECT 'pagamentos' AS etapa, l, r, count(l + r) OVER (PARTITION BY codigo, codigoug) AS pairs
    FROM e FULL JOIN o USING (codigo, codigoug)
    UNION ALL
    SELECT 'unidades', l, r, count(l + r) OVER (PARTITION BY codigoug, ano)
    FROM matched FULL JOIN u USING (codigoug, ano)
    UNION ALL
    SELECT unnest(['pagamentos', 'unidades']), NULL, NULL, 0
)
SELECT etapa, count(DISTINCT l) AS linhas_esquerda, count(DISTINCT r) AS linhas_direita, count(l + r) AS linhas_saida,
       count(l) FILTER (r IS NULL) AS sem_par_esquerda, count(r) FILTER (l IS NULL) AS sem_par_direita,
       max(pairs) AS maior_saida_por_chave
FROM joined
GROUP BY ALL
