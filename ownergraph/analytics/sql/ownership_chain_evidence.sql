-- uses: holdings, ultimate_owners
WITH RECURSIVE distances AS (
    SELECT company_id AS party, owner_id, hops AS distance FROM ultimate_owners
    UNION SELECT owner_id, owner_id, 0 FROM ultimate_owners
),
steps AS (
    SELECT DISTINCT ON (company, here.owner_id) here.party AS held_id, here.owner_id,
           there.party AS holder_id, share_pct, stated_at, here.distance
    FROM holdings
    JOIN distances here ON here.party = company::VARCHAR
    JOIN distances there ON there.party = holder::VARCHAR AND there.owner_id = here.owner_id
    WHERE there.distance = here.distance - 1
    ORDER BY holder
),
chains AS (
    SELECT held_id AS company_id, owner_id, distance AS hops, 1 AS step,
           held_id, holder_id, share_pct, stated_at
    FROM steps
    UNION ALL
    SELECT company_id, s.owner_id, hops, step + 1, s.held_id, s.holder_id, s.share_pct, s.stated_at
    FROM chains c JOIN steps s ON s.held_id = c.holder_id AND s.owner_id = c.owner_id
)
SELECT * FROM chains
