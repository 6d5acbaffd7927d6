SELECT id, valor, soma_itens, soma_produtos,
       coalesce(abs(soma_itens - valor) > 0.01, false) AS itens_divergem,
       coalesce(abs(soma_produtos - valor) > 0.01, false) AS produtos_divergem,
       coalesce(wrong, 0)::INTEGER AS precos_divergentes
FROM commitments
LEFT JOIN (SELECT id, sum(amount) AS soma_itens FROM items GROUP BY id) USING (id)
LEFT JOIN (
    SELECT id, sum(total) AS soma_produtos, count(*) FILTER (abs(quantity * price - total) > 0.01) AS wrong
    FROM purchases
    GROUP BY id
) USING (id)
WHERE itens_divergem OR produtos_divergem OR precos_divergentes > 0
