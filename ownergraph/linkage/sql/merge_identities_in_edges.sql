-- uses: leak_links, identity_clusters
SELECT l.sourceid, coalesce(a.cluster_id, src::VARCHAR) AS start_id,
       coalesce(b.cluster_id, dst::VARCHAR) AS end_id, rel_type, count(*) AS merged_rows
FROM leak_links l
LEFT JOIN identity_clusters a ON a.sourceid = l.sourceid AND a.record_id = src::VARCHAR
LEFT JOIN identity_clusters b ON b.sourceid = l.sourceid AND b.record_id = dst::VARCHAR
WHERE regexp_matches(rel_type, 'same|similar') IS NOT TRUE AND start_id <> end_id
GROUP BY ALL
