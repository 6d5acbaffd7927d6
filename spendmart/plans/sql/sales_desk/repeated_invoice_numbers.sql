SELECT numero_nf, count(*) AS qtde_notas, min(data_venda) AS primeira, max(data_venda) AS ultima
FROM nota_fiscal
GROUP BY ALL
HAVING count(numero_nf) > 1
