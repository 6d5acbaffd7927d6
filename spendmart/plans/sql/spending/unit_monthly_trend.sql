WITH taken AS (
    SELECT id, valor, codigoug AS codigo_ug, year(issued)::INTEGER AS ano, month(issued)::INTEGER AS mes_num
    FROM commitments
    WHERE is_posted AND codigoug IS NOT NULL AND issued IS NOT NULL
), grid AS (
    SELECT codigo_ug, ano::INTEGER AS ano, mes_num::INTEGER AS mes_num
    FROM (SELECT DISTINCT codigo_ug FROM taken),
         (SELECT unnest(generate_series(min(ano), max(ano))) AS ano FROM taken),
         range(1, 13) months(mes_num)
), series AS (
    SELECT codigo_ug, ano, mes_num, count(id) AS qtd_empenhos, coalesce(sum(valor), 0)::DECIMAL(28, 2) AS total_mes
    FROM grid LEFT JOIN taken USING (codigo_ug, ano, mes_num)
    GROUP BY ALL
)
SELECT *, (sum(total_mes) OVER (PARTITION BY codigo_ug, ano ORDER BY mes_num))::DECIMAL(28, 2) AS acumulado_ano,
       lag(total_mes) OVER (PARTITION BY codigo_ug, mes_num ORDER BY ano) AS total_ano_anterior,
       (total_mes - total_ano_anterior)::DOUBLE / nullif(total_ano_anterior, 0)::DOUBLE AS variacao_anual
FROM series
