SELECT creditor AS documento, first(nomecredor ORDER BY issued DESC, nomecredor DESC) AS nome_credor,
       if(len(regexp_extract_all(creditor, '[0-9]')) = 11, 'FISICA', 'JURIDICA') AS tipo_pessoa, NULL::TEXT AS uf_credor
FROM dated_rows
WHERE creditor IS NOT NULL
GROUP BY creditor
