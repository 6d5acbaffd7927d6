WITH sales AS (
    SELECT id_cliente, valor, data_venda,
           date_trunc('month', min(data_venda) OVER (PARTITION BY id_cliente))::DATE AS coorte
    FROM nota_fiscal
    WHERE data_venda IS NOT NULL AND id_cliente IN (SELECT id FROM pessoa_fisica)
), sizes AS (
    SELECT coorte, count(DISTINCT id_cliente) AS clientes_coorte FROM sales GROUP BY ALL
)
SELECT coorte, date_diff('month', coorte, data_venda)::INTEGER AS meses, clientes_coorte,
       count(DISTINCT id_cliente) AS clientes_ativos, count(DISTINCT id_cliente) / clientes_coorte AS retencao,
       sum(valor)::DECIMAL(28, 2) AS valor_total
FROM sales JOIN sizes USING (coorte)
GROUP BY 1, 2, 3
