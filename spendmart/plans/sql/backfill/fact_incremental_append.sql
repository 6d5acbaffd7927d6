SELECT id AS id_empenho_origem, if(ano <= 2022, 1, 2) AS lote, codigo AS codigo_empenho, valor AS valor_empenhado
FROM commitments
WHERE codigoug IS NOT NULL
