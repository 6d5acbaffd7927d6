WITH days AS (
    SELECT creditor AS documento, issued, max(nomecredor) AS nome_credor
    FROM dated_rows
    WHERE creditor IS NOT NULL AND nomecredor IS NOT NULL AND issued IS NOT NULL
    GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY documento ORDER BY issued)
              - row_number() OVER (PARTITION BY documento, nome_credor ORDER BY issued) AS island
    FROM days
)
SELECT documento, (row_number() OVER history)::INTEGER AS versao, nome_credor, min(issued) AS valido_de,
       lead(min(issued)) OVER history - 1 AS valido_ate, lead(min(issued)) OVER history IS NULL AS atual
FROM islands
GROUP BY documento, nome_credor, island
WINDOW history AS (PARTITION BY documento ORDER BY min(issued))
