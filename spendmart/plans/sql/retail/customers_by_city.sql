SELECT estado, cidade, count(*) AS qtde_clientes FROM places GROUP BY ALL HAVING qtde_clientes >= 50
