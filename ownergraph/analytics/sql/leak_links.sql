-- The leaked relationships that name their leak and both ends.
SELECT sourceid, node_id_start AS src, node_id_end AS dst, rel_type, start_date, end_date
FROM leak_relationships WHERE sourceid IS NOT NULL AND src IS NOT NULL AND dst IS NOT NULL
