-- uses: seats, incorporations
SELECT node_id, source, node_name, count(DISTINCT company) AS companies,
       count(DISTINCT jurisdiction) AS jurisdictions,
       rank() OVER (PARTITION BY source ORDER BY companies DESC) AS source_rank
FROM seats JOIN nodes ON node_id = officer LEFT JOIN incorporations USING (company)
GROUP BY node_id, source, node_name
HAVING companies >= 10
