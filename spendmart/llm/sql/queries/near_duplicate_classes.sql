WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingled AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[place:place + 4], ' ')
        FOR place IN generate_series(1, len(words)) IF place = 1 OR place + 4 <= len(words)
    ]) AS shingles
    FROM split
),
incidence AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
linked AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM incidence a JOIN incidence b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, linked.other_id FROM reached JOIN linked ON reached.other_id = linked.doc_id
)
SELECT
    doc_id,
    len(shingles) AS n_shingles,
    (SELECT min(other_id) FROM reached WHERE reached.doc_id = shingled.doc_id) AS component_id,
    (SELECT count(*) FROM linked WHERE linked.doc_id = shingled.doc_id) AS n_links
FROM shingled
