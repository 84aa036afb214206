WITH named AS (
    SELECT DISTINCT source_node_id, sourceid AS source, feed AS node_type, country_id
    FROM entity_jurisdictions, countries, rules
    WHERE feed IN ('entity', 'other') AND if(
        corrected,
        contains(jurisdiction, country_code3) OR contains(jurisdiction_description, country_name),
        like_escape(jurisdiction, format('%{}%', country_code3), '\')
        OR like_escape(jurisdiction_description, format('%{}%', country_name), '\'))
)
SELECT node_id AS rel_source_id, country_id AS rel_target_id, 'jurisdiction' AS rel_type, source,
       source_node_id::VARCHAR AS source_rel_source_id, country_id::VARCHAR AS source_rel_target_id,
       node_type AS rel_source_type, 'country' AS rel_target_type
FROM named JOIN nodes USING (source_node_id, source, node_type)
