-- uses: loaded_edges
SELECT column_name, text, count(*) AS edges
FROM (SELECT rel_type, source, rel_source_type, rel_target_type FROM loaded_edges)
UNPIVOT (text FOR column_name IN (rel_type, source, rel_source_type, rel_target_type))
WHERE length(text) > if(column_name = 'source', 60, 50)
GROUP BY ALL
