-- The edges of every slice before any is displaced or rejected, each with the place of its target.
-- uses: edge_ends, leak_jurisdiction_edges
WITH leaked AS (SELECT * FROM edge_ends WHERE source NOT IN ('openownership', 'cyprus')),
stated AS (SELECT * FROM edge_ends WHERE origin = 'node' AND source = 'openownership'),
registered AS (SELECT e.* FROM edge_ends e, rules WHERE source = 'cyprus' OR NOT corrected),
country_ends AS (
    SELECT country_code, country_id::DECIMAL(20, 0) AS source_id,
           {id: country_id, type: 'country', known: true, city_id: NULL::BIGINT,
            country_id: country_id, country_code: country_code} AS vertex
    FROM countries
),
register_links AS (
    SELECT registration_no, if(corrected, 'own/control', 'owner/control') AS label, source_id,
           vertex
    FROM rules, register_persons
    JOIN registered ON source_id = person_id AND vertex.type = 'officer'
    UNION ALL
    SELECT registration_no, 'address', source_id, vertex
    FROM register_organisations JOIN registered ON source_id = address_seq_no AND origin = 'address'
    UNION ALL
    SELECT registration_no, 'jurisdiction', source_id, vertex
    FROM register_organisations, country_ends WHERE country_code = 'CY'
),
links(slice, source, label, from_id, to_id, tail, head) AS (
    SELECT 'leak', sourceid,
           if(regexp_matches(rel_type, 'same|similar'), 'same',
              regexp_replace(rel_type, if(corrected, '_of$', '_of'), '', 'g')),
           node_id_start, node_id_end, a.vertex, b.vertex
    FROM rules, leak_relationships
    LEFT JOIN leaked a ON a.source = sourceid AND a.source_id = node_id_start
    LEFT JOIN leaked b ON b.source = sourceid AND b.source_id = node_id_end
    UNION ALL
    SELECT 'ownership', a.source, if(a.vertex.type <> b.vertex.type, 'own/control', 'other'),
           a.source_id, b.source_id, a.vertex, b.vertex
    FROM ownership_relationships, stated a, stated b
    WHERE a.source_id = subject_statement_id AND b.source_id = interest_statement_id
    UNION ALL
    SELECT 'ownership', a.source, 'address', source_id, source_id, a.vertex, b.vertex
    FROM rules, stated a JOIN edge_ends b USING (source_id)
    WHERE b.origin = 'address' AND (b.source = a.source OR NOT corrected)
    UNION ALL
    SELECT 'ownership', a.source, 'jurisdiction', a.source_id, b.source_id,
           struct_update(a.vertex, type := 'entity'), b.vertex
    FROM entity_jurisdictions, stated a, country_ends b
    WHERE feed = 'statement' AND a.source_id = source_node_id AND b.country_code = jurisdiction
    UNION ALL
    SELECT 'register', 'cyprus', label, a.source_id, b.source_id, a.vertex, b.vertex
    FROM registered a JOIN register_links b ON a.source_id = registration_no
    WHERE a.vertex.type = 'entity'
),
places AS (
    SELECT source, source_id, unnest(['city', 'country']) AS kind,
           unnest([vertex.city_id, vertex.country_id]) AS place_id
    FROM edge_ends
)
SELECT slice, tail.id AS rel_source_id, head.id AS rel_target_id, label AS rel_type, source,
       from_id::VARCHAR AS source_rel_source_id, to_id::VARCHAR AS source_rel_target_id,
       tail.type AS rel_source_type, head.type AS rel_target_type,
       tail.known IS NULL OR head.known IS NULL AS lacks_end, head AS target
FROM links
UNION ALL
SELECT 'place', NULL, place_id, kind, source, source_id::VARCHAR, place_id::VARCHAR, 'address',
       kind, false, NULL
FROM places WHERE place_id IS NOT NULL
UNION ALL
SELECT 'jurisdiction', *, false, NULL FROM leak_jurisdiction_edges
