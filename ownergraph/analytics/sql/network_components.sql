-- rules: corrected
-- uses: accepted_edges
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([rel_source_id, rel_target_id]) AS here,
           unnest([rel_target_id, rel_source_id]) AS there
    FROM accepted_edges
    WHERE NOT lacks_end
      AND NOT list_has_any([rel_source_type, rel_target_type], ['address', 'city', 'country'])
),
lowest(node_id, network_id) USING KEY (node_id) AS (
    SELECT node_id, node_id FROM nodes
    UNION ALL
    SELECT there, min(l.network_id)
    FROM lowest l
    JOIN links ON here = l.node_id
    JOIN recurring.lowest known ON known.node_id = there
    WHERE l.network_id < known.network_id
    GROUP BY there
)
SELECT node_id, network_id, count(*) OVER network AS network_size,
       count(*) FILTER (node_type = 'entity') OVER network AS companies
FROM lowest JOIN nodes USING (node_id)
WINDOW network AS (PARTITION BY network_id)
