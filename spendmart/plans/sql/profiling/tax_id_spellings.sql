SELECT lpad(digits, CASE WHEN length(digits) <= 11 THEN 11 ELSE greatest(length(digits), 14) END::INTEGER, '0') AS digitos,
       count(DISTINCT creditor) AS grafias, count(*) AS linhas
FROM (SELECT creditor, regexp_replace(creditor, '[^0-9]', '', 'g') AS digits FROM dated_rows)
WHERE digits <> ''
GROUP BY ALL
HAVING grafias > 1
