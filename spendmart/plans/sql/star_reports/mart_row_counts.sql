SELECT tabela, linhas
FROM (
    SELECT (SELECT count(*) FROM dim_calendar) AS dim_tempo,
           (SELECT count(*) FROM dim_spending_unit) AS dim_unidade_gestora,
           (SELECT count(*) FROM dim_creditor) AS dim_credor,
           (SELECT count(*) FROM dim_expense_nature) AS dim_natureza_despesa,
           (SELECT count(*) FROM dim_funding_source) AS dim_fonte_recurso,
           (SELECT count(*) FROM dim_work_programme) AS dim_programa_trabalho,
           (SELECT count(*) FROM dim_product) AS dim_produto,
           (SELECT count(*) FROM fact_commitment) AS fato_empenho,
           (SELECT count(*) FROM monthly_unit_summary) AS mv_empenho_ug_mes
) UNPIVOT (linhas FOR tabela IN (COLUMNS(*)))
