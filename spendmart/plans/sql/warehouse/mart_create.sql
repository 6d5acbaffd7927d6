SELECT tabela, colunas, true AS descrita,
       CASE tabela WHEN 'dim_tempo' THEN (SELECT count(*) FROM dim_calendar) ELSE 0 END AS linhas
FROM (VALUES ('dim_tempo', 10), ('dim_unidade_gestora', 8), ('dim_credor', 5), ('dim_natureza_despesa', 9),
             ('dim_fonte_recurso', 5), ('dim_programa_trabalho', 9), ('dim_produto', 4), ('fato_empenho', 17),
             ('mv_empenho_ug_mes', 12)) declared(tabela, colunas)
