WITH centred AS (
    SELECT codigo_ug, ano, mes_num, 12 * (ano - avg(ano) OVER same_month) AS months,
           avg(total_mes) OVER same_month AS level, total_mes - level AS excess
    FROM unit_monthly_trend
    WINDOW same_month AS (PARTITION BY codigo_ug, mes_num)
), slopes AS (
    SELECT codigo_ug, coalesce(sum(months * excess) / nullif(sum(months * months), 0), 0) AS tendencia_mensal
    FROM centred
    GROUP BY ALL
)
SELECT codigo_ug, max(ano) + 1 AS ano, mes_num, tendencia_mensal,
       greatest(max(level) + tendencia_mensal * (max(months) + 12), 0) AS valor_previsto
FROM centred JOIN slopes USING (codigo_ug)
GROUP BY codigo_ug, mes_num, tendencia_mensal
