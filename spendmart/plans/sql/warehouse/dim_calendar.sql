SELECT strftime(d, '%Y%m%d')::INTEGER AS sk_tempo, d::DATE AS data_completa, day(d)::SMALLINT AS dia,
       month(d)::SMALLINT AS mes_num,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro',
        'Dezembro'][month(d)] AS mes_nome,
       quarter(d)::SMALLINT AS trimestre, ((quarter(d) + 1) // 2)::SMALLINT AS semestre, year(d)::SMALLINT AS ano,
       ['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado',
           'Domingo'][isodow(d)] AS dia_semana,
       (isodow(d) > 5)::SMALLINT AS flag_fds
FROM (SELECT unnest(range(make_date(first_year, 1, 1), make_date(last_year + 1, 1, 1), INTERVAL 1 DAY)) AS d
    FROM issue_years)
