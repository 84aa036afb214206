-- Nodes and addresses as the struct that describes an end of an edge. An address has no id here,
-- since the order of address ids is open, and carries its place instead.
-- uses: resolved_addresses
SELECT 'node' AS origin, source, source_node_id AS source_id,
       {id: node_id, type: node_type, known: true, city_id: NULL::BIGINT,
        country_id: NULL::BIGINT, country_code: NULL::VARCHAR,
        address: NULL::VARCHAR, city: NULL::VARCHAR} AS vertex
FROM nodes
UNION ALL
SELECT 'address', source, id,
       {id: NULL::BIGINT, type: 'address', known: true, city_id: city_id,
        country_id: country_id, country_code: country_code, address: address, city: city}
FROM resolved_addresses
