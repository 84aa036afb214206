-- uses: holdings
WITH RECURSIVE links(here, there) AS (
    SELECT company, holder FROM holdings UNION SELECT holder, company FROM holdings
),
walks AS (
    SELECT DISTINCT source_node_id AS party, 0 AS hops, source_node_id AS origin
    FROM entity_jurisdictions WHERE feed = 'statement' AND jurisdiction = 'CY'
    UNION ALL
    SELECT there, hops + 1, min(origin) FROM walks JOIN links ON here = party
    WHERE hops < 6 GROUP BY there, hops
)
SELECT party::VARCHAR AS party_id, min(hops) AS hops, arg_min(origin, hops)::VARCHAR AS nearest_id
FROM walks GROUP BY party
