WITH leaked AS (
    SELECT source, source_node_id AS id FROM nodes
    UNION SELECT sourceid, node_id FROM leak_addresses
),
stated AS (SELECT source_node_id AS id FROM nodes WHERE source = 'openownership'),
registered AS (SELECT source_node_id AS id, node_type FROM nodes WHERE source = 'cyprus'),
missing(table_name, column_name, source, id) AS (
    SELECT 'leak_relationships', 'node_id_start', sourceid, node_id_start
    FROM leak_relationships ANTI JOIN leaked ON source = sourceid AND id = node_id_start
    UNION ALL
    SELECT 'leak_relationships', 'node_id_end', sourceid, node_id_end
    FROM leak_relationships ANTI JOIN leaked ON source = sourceid AND id = node_id_end
    UNION ALL
    SELECT 'ownership_relationships', 'subject_statement_id', 'openownership', subject_statement_id
    FROM ownership_relationships ANTI JOIN stated ON id = subject_statement_id
    UNION ALL
    SELECT 'ownership_relationships', 'interest_statement_id', 'openownership',
           interest_statement_id
    FROM ownership_relationships ANTI JOIN stated ON id = interest_statement_id
    UNION ALL
    SELECT 'register_persons', 'registration_no', 'cyprus', registration_no
    FROM register_persons ANTI JOIN registered ON id = registration_no AND node_type = 'entity'
    UNION ALL
    SELECT 'register_persons', 'person_id', 'cyprus', person_id
    FROM register_persons ANTI JOIN registered ON id = person_id AND node_type = 'officer'
    UNION ALL
    SELECT 'register_organisations', 'registration_no', 'cyprus', registration_no
    FROM register_organisations
    ANTI JOIN registered ON id = registration_no AND node_type = 'entity'
    UNION ALL
    SELECT 'register_organisations', 'address_seq_no', 'cyprus', address_seq_no
    FROM register_organisations ANTI JOIN register_addresses USING (address_seq_no)
)
SELECT table_name, column_name, source, id::VARCHAR AS missing_id, count(*) AS mentions
FROM missing WHERE id IS NOT NULL
GROUP BY ALL
