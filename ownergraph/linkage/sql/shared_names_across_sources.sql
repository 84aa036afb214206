WITH worded AS (
    SELECT *,
           regexp_extract_all(upper(node_name), '[\pL\p{Nd}]+').list_distinct().list_sort() AS words
    FROM nodes WHERE source IS NOT NULL AND node_type IS NOT NULL
)
SELECT node_id, array_to_string(words, ' ') AS name_key, min(node_id) OVER namesakes AS group_id,
       count(*) OVER namesakes AS group_size, count(DISTINCT source) OVER namesakes AS source_count
FROM worded WHERE len(words) >= 2
WINDOW namesakes AS (PARTITION BY node_type, words)
QUALIFY source_count > 1
