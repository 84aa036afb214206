-- uses: holdings
WITH RECURSIVE links AS (
    SELECT * FROM holdings WHERE company <> holder AND share_pct > 0 AND share_pct <= 100
),
chains AS (
    SELECT company, holder, share_pct / 100 AS weight, 1 AS hops
    FROM links WHERE holder NOT IN (SELECT company FROM links)
    UNION ALL
    SELECT l.company, c.holder, sum(c.weight * l.share_pct / 100), c.hops + 1
    FROM chains c JOIN links l ON l.holder = c.company
    WHERE c.hops < 20
    GROUP BY l.company, c.holder, c.hops
)
SELECT company::VARCHAR AS company_id, holder::VARCHAR AS owner_id, sum(weight) AS effective_share
FROM chains GROUP BY ALL
