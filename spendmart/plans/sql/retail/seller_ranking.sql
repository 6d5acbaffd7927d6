SELECT nome AS nome_vendedor, count(numero_nf) AS qtde_notas_fiscais,
       sum(valor)::DECIMAL(28, 2) AS valor_total_vendido, sum(valor)::DOUBLE / count(valor) AS ticket_medio
FROM pessoa_fisica seller, nota_fiscal
WHERE seller.id = id_vendedor
GROUP BY ALL
