WITH movements AS (
    SELECT issued, valor AS empenhado FROM commitments WHERE is_posted
    UNION ALL BY NAME
    SELECT issued, valor AS pago FROM payments WHERE is_posted
), days AS (
    SELECT unnest(range(make_date(year(min(issued)), 1, 1), make_date(year(max(issued)) + 1, 1, 1), INTERVAL 1 DAY))::DATE
        AS data_completa
    FROM movements
)
SELECT data_completa, coalesce(sum(empenhado), 0)::DECIMAL(28, 2) AS empenhado,
       coalesce(sum(pago), 0)::DECIMAL(28, 2) AS pago
FROM days LEFT JOIN movements ON issued = data_completa
GROUP BY data_completa
