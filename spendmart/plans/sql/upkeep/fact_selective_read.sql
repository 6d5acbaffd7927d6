WITH coded AS (
    SELECT *, unnest(['credor', 'natureza', 'fonte', 'programa']) AS dimensao,
           unnest([documento, codigo_natureza, codigo_fonte, codigo_programa]) AS codigo
    FROM fact_commitment
), asked AS (
    SELECT dimensao, unnest(['comum', 'rara']) AS consulta,
           unnest([first(codigo ORDER BY facts DESC, codigo), first(codigo ORDER BY facts, codigo)]) AS codigo
    FROM (SELECT dimensao, codigo, count(*) AS facts FROM coded WHERE codigo IS NOT NULL GROUP BY ALL)
    GROUP BY dimensao
)
SELECT dimensao, consulta, codigo, id_empenho_origem, codigo_empenho, codigo_ug, sk_tempo_emissao, status_documento,
       valor_empenhado, ano_exercicio
FROM asked JOIN coded USING (dimensao, codigo)
