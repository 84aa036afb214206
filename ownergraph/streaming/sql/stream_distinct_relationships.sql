SELECT DISTINCT sourceid, node_id_start::VARCHAR AS node_id_start,
       node_id_end::VARCHAR AS node_id_end, rel_type, start_date, end_date
FROM leak_relationships
