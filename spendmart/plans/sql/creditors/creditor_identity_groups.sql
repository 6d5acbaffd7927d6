WITH RECURSIVE mentions AS (
    SELECT DISTINCT codigocredor AS documento, regexp_extract_all(codigocredor, '[0-9]') AS digits,
           nullif(nullif(nomecredor, 'NULL'), '') AS name
    FROM empenhos
    WHERE len(digits) IN (11, 14)
), links AS (
    SELECT a.documento, b.documento AS other FROM mentions a JOIN mentions b USING (digits)
    UNION
    SELECT a.documento, b.documento FROM mentions a JOIN mentions b USING (name)
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.documento, l.other FROM reached r JOIN links l ON l.documento = r.other
)
SELECT documento, min(other) AS grupo, count(*) AS tamanho_grupo FROM reached GROUP BY ALL
