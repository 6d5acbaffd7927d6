-- Each known person with each city in which they have an address.
SELECT DISTINCT a.id_pessoa AS id_cliente, s.sigla AS estado, c.descricao AS cidade
FROM estado s, cidade c, bairro d, endereco a
WHERE c.id_estado = s.id AND d.id_cidade = c.id AND a.id_bairro = d.id AND a.id_pessoa IN (SELECT id FROM pessoa_fisica)
