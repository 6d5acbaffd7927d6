SELECT codigoug, max(amounts) AS qtd_empenhos, avg(abs(excess)) AS desvio_medio,
       arg_max(digit, excess)::INTEGER AS digito_em_excesso
FROM (
    SELECT codigoug, digit, count(*) AS amounts,
           avg(starts_with(ltrim(valor::TEXT, '0.'), digit::TEXT)::INTEGER) - log10(1 + 1 / digit) AS excess
    FROM commitments, range(1, 10) digits(digit)
    WHERE is_posted AND codigoug IS NOT NULL AND valor > 0
    GROUP BY codigoug, digit
)
GROUP BY codigoug
