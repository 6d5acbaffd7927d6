SELECT id, nature AS codigo_natureza, funding AS codigo_fonte, programme AS codigo_programa FROM coded_commitments
