SELECT ano_exercicio, count(*) AS fatos, count(codigo_ug) AS dim_unidade_gestora, count(documento) AS dim_credor,
       count(codigo_natureza) AS dim_natureza_despesa, count(codigo_fonte) AS dim_fonte_recurso,
       count(codigo_programa) AS dim_programa_trabalho, count(id_produto_origem) AS dim_produto
FROM fact_commitment
GROUP BY ALL
