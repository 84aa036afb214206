-- A company's head is looked up at every instant at which a majority anywhere above it changes.
-- uses: ownership_history
WITH RECURSIVE majorities AS (
    SELECT * FROM ownership_history
    WHERE company_id <> holder_id AND share_pct > 50 AND share_pct <= 100
),
ever_above AS (
    SELECT company_id, company_id AS party FROM majorities
    UNION SELECT e.company_id, holder_id FROM ever_above e JOIN majorities m ON m.company_id = party
),
instants AS (
    SELECT DISTINCT e.company_id, unnest([valid_from, coalesce(valid_to, valid_from)]) AS changed_at
    FROM ever_above e JOIN majorities m ON m.company_id = party
),
control AS (
    SELECT DISTINCT ON (party, changed_at) party, changed_at, holder_id
    FROM instants JOIN ever_above USING (company_id) JOIN majorities m ON m.company_id = party
    WHERE valid_from <= changed_at AND (changed_at < valid_to OR valid_to IS NULL)
    ORDER BY share_pct DESC, holder_id::HUGEINT
),
reached AS (
    SELECT company_id, changed_at, company_id AS party FROM instants
    UNION SELECT company_id, changed_at, holder_id FROM reached JOIN control USING (party, changed_at)
),
heads AS (
    SELECT company_id, changed_at,
           max(party) FILTER (holder_id IS NULL AND party <> company_id) AS new_head_id
    FROM reached LEFT JOIN control USING (party, changed_at)
    GROUP BY ALL
)
SELECT company_id, changed_at,
       lag(new_head_id) OVER (PARTITION BY company_id ORDER BY changed_at) AS old_head_id, new_head_id
FROM heads
QUALIFY old_head_id IS DISTINCT FROM new_head_id
