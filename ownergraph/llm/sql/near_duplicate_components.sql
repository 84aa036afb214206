-- Every pair of documents with a common shingle is measured, and the links are followed to their end.
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.size + y.size - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON reached = a
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id,
       min(reached) = doc_id AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
