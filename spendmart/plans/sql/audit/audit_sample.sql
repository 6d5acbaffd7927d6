WITH laid_out AS (
    SELECT id, ano, codigoug, valor,
           (sum(valor) OVER (PARTITION BY ano ORDER BY id))::DECIMAL(28, 2) AS valor_acumulado,
           sum(valor) OVER (PARTITION BY ano) AS total
    FROM commitments
    WHERE is_posted AND ano IS NOT NULL AND valor > 0
)
SELECT id, ano, codigoug, valor, valor_acumulado, count(*)::INTEGER AS pontos
FROM laid_out, range(1, 101) points(k)
WHERE total * (2 * k - 1) > 200 * (valor_acumulado - valor) AND total * (2 * k - 1) <= 200 * valor_acumulado
GROUP BY ALL
