-- uses: leak_links
WITH RECURSIVE links AS (
    SELECT DISTINCT sourceid, unnest([src, dst]) AS here, unnest([dst, src]) AS there
    FROM leak_links WHERE regexp_matches(rel_type, 'same|similar')
),
lowest(sourceid, id, cluster) USING KEY (sourceid, id) AS (
    SELECT DISTINCT sourceid, here, here FROM links
    UNION ALL
    SELECT l.sourceid, there, min(l.cluster)
    FROM lowest l
    JOIN links ON links.sourceid = l.sourceid AND here = l.id
    JOIN recurring.lowest known ON known.sourceid = l.sourceid AND known.id = there
    WHERE l.cluster < known.cluster
    GROUP BY l.sourceid, there
)
SELECT sourceid, id::VARCHAR AS record_id, cluster::VARCHAR AS cluster_id,
       count(*) OVER (PARTITION BY sourceid, cluster) AS cluster_size
FROM lowest
