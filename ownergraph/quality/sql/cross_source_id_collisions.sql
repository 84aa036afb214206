-- uses: address_rows
WITH uses AS (
    SELECT source, source_node_id AS id, true AS is_node FROM nodes
    UNION ALL SELECT source, id, false FROM address_rows
)
SELECT id::VARCHAR AS source_id, count(DISTINCT source) AS source_count,
       string_agg(DISTINCT source, '|' ORDER BY source) AS sources,
       count(*) FILTER (is_node) AS node_rows, count(*) FILTER (NOT is_node) AS address_rows
FROM uses WHERE source IS NOT NULL AND id IS NOT NULL
GROUP BY id
HAVING source_count > 1
