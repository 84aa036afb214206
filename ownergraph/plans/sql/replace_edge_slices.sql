-- uses: all_edges
SELECT source, rel_type, count(*) AS edges
FROM all_edges
WHERE slice = 'ownership'
   OR source IS DISTINCT FROM 'openownership'
      AND (slice = 'place' OR slice = 'leak' AND (rel_type IN ('city', 'country')) IS NOT TRUE)
GROUP BY ALL
