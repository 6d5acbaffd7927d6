SELECT 'empenhos' AS tabela, 'codigoug' AS regra, count(*) AS verificadas, count(*) - count(codigoug) AS violacoes
FROM empenhos
UNION ALL SELECT 'empenhos', 'codigo', count(*), count(*) - count(codigo) FROM empenhos WHERE codigoug IS NOT NULL
UNION ALL SELECT 'empenhos', 'ano', count(*), count(*) - count(ano) FROM empenhos WHERE codigoug IS NOT NULL
UNION ALL SELECT 'empenhos', 'nomeug', count(*), count(*) - count(nomeug) FROM empenhos WHERE codigoug IS NOT NULL
UNION ALL SELECT 'empenhos', 'nomecredor', count(*), count(*) - count(nomecredor) FROM dated_rows
WHERE creditor IS NOT NULL
UNION ALL SELECT 'unidade_gestora', 'titulo', count(*), count(*) - count(titulo) FROM unidade_gestora
WHERE codigo IS NOT NULL
