SELECT month(data_venda)::INTEGER AS mes_num,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro',
        'Dezembro'][month(data_venda)] AS mes_nome,
       count(*) AS qtde_notas, sum(valor)::DECIMAL(28, 2) AS valor_total
FROM nota_fiscal
WHERE data_venda IS NOT NULL
GROUP BY ALL
