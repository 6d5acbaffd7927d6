-- One row per commitment with its nature, funding-source and programme code.
SELECT c.*,
       (SELECT max(tag_name) FROM tags t WHERE t.id = c.id AND tag_type = 33) AS nature,
       (SELECT max(tag_name) FROM tags t WHERE t.id = c.id AND tag_type = 28) AS funding,
       (SELECT max(tag_name) FROM tags t WHERE t.id = c.id AND tag_type = 67) AS programme
FROM commitments c
