SELECT numero_nf AS numero_nota_fiscal, data_venda, customer.nome AS nome_cliente, seller.nome AS nome_vendedor,
       id_forma_pagto AS forma_pagamento
FROM nota_fiscal, pessoa_fisica customer, pessoa_fisica seller
WHERE customer.id = id_cliente AND seller.id = id_vendedor
