SELECT estado, cidade, date_trunc('month', data_venda)::DATE AS mes, count(*) AS qtde_notas,
       count(DISTINCT id_cliente) AS qtde_clientes, sum(valor)::DECIMAL(28, 2) AS valor_total
FROM nota_fiscal JOIN places USING (id_cliente)
WHERE data_venda IS NOT NULL
GROUP BY ALL
