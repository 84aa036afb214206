-- uses: edge_table_content
-- compares with corrected: edge_table_content
SELECT source, rel_type, source_rel_source_id, source_rel_target_id, rel_source_type,
       rel_target_type,
       count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count
FROM (
    SELECT *, true AS is_old FROM edge_table_content
    UNION ALL SELECT *, false FROM corrected_edge_table_content
)
GROUP BY ALL
HAVING old_count <> new_count
