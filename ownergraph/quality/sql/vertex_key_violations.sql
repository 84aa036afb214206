-- uses: edge_ends
SELECT source, source_id::VARCHAR AS source_id,
       count(*) FILTER (origin = 'node') AS node_rows,
       count(*) FILTER (origin = 'address') AS address_rows
FROM edge_ends
WHERE source NOT IN ('openownership', 'cyprus') AND source_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
