-- uses: controlling_parents
SELECT top_parent_id, count(DISTINCT company_id) AS companies, max(depth) AS max_depth,
       count(DISTINCT country_id) AS jurisdictions
FROM controlling_parents
LEFT JOIN entity_jurisdictions ON feed = 'statement' AND source_node_id::VARCHAR = company_id
LEFT JOIN countries ON country_code = jurisdiction
WHERE top_parent_id IS NOT NULL
GROUP BY ALL
