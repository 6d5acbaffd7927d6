-- One row per commitment id.
SELECT DISTINCT ON (id) * FROM dated_rows
