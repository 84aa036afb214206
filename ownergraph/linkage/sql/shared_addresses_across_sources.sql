WITH texts(dataset, id, text) AS (
    SELECT 'leak', node_id, address FROM leak_addresses
    UNION ALL SELECT 'ownership', statementid, address FROM ownership_addresses
    UNION ALL
    SELECT 'register', address_seq_no, concat_ws(' ', territory, street, building)
    FROM register_addresses
),
worded AS (
    SELECT *, regexp_extract_all(upper(text), '[\pL\p{Nd}]+').list_distinct().list_sort() AS words
    FROM texts
)
SELECT array_to_string(words, ' ') AS address_key,
       count(DISTINCT id) FILTER (dataset = 'leak') AS leak_ids,
       count(DISTINCT id) FILTER (dataset = 'ownership') AS statement_ids,
       count(DISTINCT id) FILTER (dataset = 'register') AS register_ids
FROM worded WHERE len(words) >= 3
GROUP BY words
HAVING count(DISTINCT dataset) > 1
