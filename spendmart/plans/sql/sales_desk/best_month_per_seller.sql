WITH monthly AS (
    SELECT id_vendedor, sum(valor)::DECIMAL(28, 2) AS valor_total, date_trunc('month', data_venda)::DATE AS mes
    FROM nota_fiscal
    WHERE id_vendedor IS NOT NULL AND data_venda IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM monthly QUALIFY 1 = row_number() OVER (PARTITION BY id_vendedor ORDER BY valor_total DESC, mes DESC)
