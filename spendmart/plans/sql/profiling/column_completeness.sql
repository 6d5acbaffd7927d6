SELECT ano, count(*) AS linhas, count(COLUMNS(* EXCLUDE ano))
FROM (
    SELECT ano, codigo, codigoug, nomeug, codigocredor, nomecredor, modalidade, statusdocumento, tipoalteracao,
           codparcela, dataemissao, datacontabilizacao, valor
    FROM empenhos
)
GROUP BY ano
