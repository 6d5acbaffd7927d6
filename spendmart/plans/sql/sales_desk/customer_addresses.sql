SELECT p.id AS id_cliente, nome AS nome_cliente, id_bairro, descricao AS cidade, sigla AS estado
FROM estado s, cidade c, bairro d, endereco, pessoa_fisica p
WHERE id_estado = s.id AND id_cidade = c.id AND id_bairro = d.id AND id_pessoa = p.id
