SELECT id, codigoug, codigo, issued AS emissao, posted AS contabilizacao FROM commitments WHERE posted < issued
