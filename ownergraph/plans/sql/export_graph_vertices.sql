-- uses: accepted_edges
WITH vertices AS (
    SELECT 'node' AS kind, node_id AS vertex_id, node_name AS label FROM nodes
    UNION ALL SELECT 'city', city_id, city_name FROM cities
    UNION ALL SELECT 'country', country_id, country_name FROM countries
),
ends AS (
    SELECT rel_source_type AS type, rel_source_id AS vertex_id, true AS leaves FROM accepted_edges
    UNION ALL SELECT rel_target_type, rel_target_id, false FROM accepted_edges
),
kinds AS (SELECT *, if(type IN ('address', 'city', 'country'), type, 'node') AS kind FROM ends)
SELECT kind, vertex_id, label,
       count(*) FILTER (leaves) AS out_degree, count(*) FILTER (NOT leaves) AS in_degree
FROM vertices LEFT JOIN kinds USING (kind, vertex_id)
GROUP BY ALL
