SELECT id, codigoug, codigo, posted AS contabilizacao FROM commitments ORDER BY posted DESC NULLS LAST, id
