SELECT id, codigoug, codigo, valor, creditor AS documento, nullif(codparcela, 'NULL') AS cod_parcela,
       posted AS contabilizacao
FROM commitments
