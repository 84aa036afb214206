-- uses: holdings
WITH RECURSIVE links AS (SELECT * FROM holdings WHERE company <> holder),
reached(party, owner, hops) USING KEY (party, owner) AS (
    SELECT DISTINCT holder, holder, 0 FROM links WHERE holder NOT IN (SELECT company FROM links)
    UNION ALL
    SELECT DISTINCT company, r.owner, r.hops + 1
    FROM reached r JOIN links ON holder = r.party
    ANTI JOIN recurring.reached seen ON seen.party = company AND seen.owner = r.owner
)
SELECT party::VARCHAR AS company_id, owner::VARCHAR AS owner_id, hops FROM reached WHERE hops > 0
