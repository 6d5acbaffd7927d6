SELECT codigoug, min(issued) AS menor_emissao, max(issued) AS maior_emissao, min(codigo) AS menor_codigo,
       max(codigo) AS maior_codigo, min(valor) AS menor_valor, max(valor) AS maior_valor
FROM commitments
WHERE codigoug IS NOT NULL
GROUP BY ALL
