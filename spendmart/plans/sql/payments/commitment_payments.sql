SELECT *
FROM (SELECT COLUMNS('(.*)') AS 'e_\1' FROM empenhos),
     (SELECT COLUMNS('(.*)') AS 'obo_\1' FROM ordem_bancaria_orcamentaria),
     (SELECT COLUMNS('(.*)') AS 'ug_\1' FROM unidade_gestora)
WHERE obo_codigone = e_codigo AND obo_codigoug = e_codigoug AND ug_codigo = e_codigoug AND ug_ano = e_ano
