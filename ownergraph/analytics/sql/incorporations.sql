-- rules: corrected
-- uses: accepted_edges
SELECT DISTINCT rel_source_id AS company, rel_target_id AS jurisdiction
FROM accepted_edges
WHERE rel_type = 'jurisdiction' AND rel_source_type = 'entity' AND rel_target_type = 'country'
