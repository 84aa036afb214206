-- The edges that no later slice displaces, each with its first text that is too long, if any.
-- uses: all_edges
SELECT e.*, CASE
           WHEN length(rel_type) > 50 THEN {name: 'rel_type', text: rel_type}
           WHEN length(source) > 60 THEN {name: 'source', text: source}
           WHEN length(rel_source_type) > 50 THEN {name: 'rel_source_type', text: rel_source_type}
           WHEN length(rel_target_type) > 50 THEN {name: 'rel_target_type', text: rel_target_type}
       END AS too_long
FROM all_edges e, rules
WHERE corrected OR (
    slice = 'leak' AND rel_type IN ('city', 'country')
    OR slice <> 'ownership' AND source = 'openownership'
) IS NOT TRUE
