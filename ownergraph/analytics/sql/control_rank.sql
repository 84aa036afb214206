-- uses: holdings
WITH RECURSIVE links AS (
    SELECT company, holder, 1 / count(*) OVER (PARTITION BY company) AS share
    FROM holdings WHERE company <> holder
),
parties AS (SELECT company AS party FROM links UNION SELECT holder FROM links),
flows AS (
    SELECT company, holder, share, 0 AS shared_out FROM links
    UNION ALL
    SELECT party, party, 0, (party NOT IN (SELECT company FROM links))::INT FROM parties
),
scores AS (
    SELECT 0 AS step, party, 1 / count(*) OVER () AS score FROM parties
    UNION ALL
    SELECT step + 1, holder,
           0.85 * sum(score * share)
           + (0.15 + 0.85 * sum(sum(score * shared_out)) OVER ()) / count(*) OVER ()
    FROM scores JOIN flows ON company = party
    WHERE step < 20
    GROUP BY step, holder
)
SELECT party::VARCHAR AS party_id, score FROM scores WHERE step = 20
