WITH taken AS (
    SELECT coalesce(valor, 0) AS valor, string_split(programme, '.') AS pieces
    FROM coded_commitments
    WHERE is_posted AND codigoug IS NOT NULL AND programme IS NOT NULL
), nodes AS (
    SELECT array_to_string(pieces[1:nivel], '.') AS caminho, nivel::INTEGER AS nivel,
           CASE WHEN nivel > 1 THEN array_to_string(pieces[1:nivel - 1], '.') END AS caminho_pai,
           count(*) AS qtd_empenhos, sum(valor)::DECIMAL(28, 2) AS total_empenhado
    FROM taken, range(1, 8) depths(nivel)
    WHERE nivel <= len(pieces)
    GROUP BY ALL
)
SELECT n.*,
       n.total_empenhado::DOUBLE / nullif(coalesce(p.total_empenhado, (SELECT sum(valor) FROM taken)),
           0)::DOUBLE AS fatia_do_pai
FROM nodes n LEFT JOIN nodes p ON p.caminho = n.caminho_pai
