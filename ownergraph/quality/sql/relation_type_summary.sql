-- uses: accepted_edges
SELECT source, rel_type, rel_source_type, rel_target_type, count(*) AS edges,
       count(DISTINCT [source_rel_source_id, source_rel_target_id]) AS distinct_pairs,
       count(*) FILTER (lacks_end) AS dangling
FROM accepted_edges
GROUP BY ALL
