WITH parties AS (SELECT * FROM nodes WHERE source = 'openownership')
SELECT a.node_id AS rel_source_id, b.node_id AS rel_target_id,
       if(a.node_type <> b.node_type, 'own/control', 'other') AS rel_type, a.source,
       a.source_node_id::VARCHAR AS source_rel_source_id,
       b.source_node_id::VARCHAR AS source_rel_target_id,
       a.node_type AS rel_source_type, b.node_type AS rel_target_type
FROM ownership_relationships, parties a, parties b
WHERE a.source_node_id = subject_statement_id AND b.source_node_id = interest_statement_id
