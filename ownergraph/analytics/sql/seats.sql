-- rules: corrected
-- uses: accepted_edges
SELECT rel_source_id AS officer, rel_target_id AS company
FROM accepted_edges WHERE rel_source_type = 'officer' AND rel_target_type = 'entity'
UNION
SELECT rel_target_id, rel_source_id
FROM accepted_edges WHERE rel_source_type = 'entity' AND rel_target_type = 'officer'
