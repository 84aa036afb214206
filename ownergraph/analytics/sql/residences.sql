-- rules: corrected
-- uses: accepted_edges
SELECT DISTINCT rel_source_id AS party, rel_source_type AS party_type, source,
       source_rel_target_id AS source_address_id,
       target.city_id, target.country_id, target.country_code
FROM accepted_edges WHERE rel_target_type = 'address'
