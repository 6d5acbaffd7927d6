WITH lags AS (
    SELECT codigoug AS codigo_ug, year(issued)::INTEGER AS ano, (posted - issued)::INTEGER AS days,
           len(list_filter(generate_series(issued + 1, posted, INTERVAL 1 DAY),
               lambda d: isodow(d) <= 5)) AS working_days
    FROM commitments
    WHERE codigoug IS NOT NULL AND issued IS NOT NULL
), groups AS (
    SELECT codigo_ug, ano, count(*) FILTER (days IS NULL) AS sem_data, count(*) FILTER (days < 0) AS antecipados,
           count(*) FILTER (days >= 0) AS medidos, list(days ORDER BY days) FILTER (days >= 0) AS sorted,
           avg(working_days) FILTER (days >= 0) AS media_dias_uteis
    FROM lags
    GROUP BY ALL
)
SELECT codigo_ug, ano, sem_data, antecipados, medidos, list_avg(sorted) AS media_dias,
       sorted[(medidos + 1) // 2] AS mediana_dias, sorted[(9 * medidos + 9) // 10] AS p90_dias, media_dias_uteis
FROM groups
