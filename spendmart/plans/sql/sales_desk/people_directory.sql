SELECT * FROM pessoa_fisica ORDER BY nome NULLS LAST, id
