SELECT creditor AS documento, first(nomecredor ORDER BY stage DESC, issued DESC, nomecredor DESC) AS nome_credor,
       if(len(regexp_extract_all(creditor, '[0-9]')) = 11, 'FISICA', 'JURIDICA') AS tipo_pessoa,
       ['mantido', 'inserido', 'atualizado'][bit_or(stage)] AS acao
FROM (SELECT *, if(ano <= 2022, 1, 2) AS stage FROM dated_rows)
WHERE creditor IS NOT NULL
GROUP BY creditor
