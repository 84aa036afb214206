-- uses: holdings
WITH RECURSIVE control AS (
    SELECT DISTINCT ON (company) company, holder
    FROM holdings WHERE company <> holder AND share_pct > 50 AND share_pct <= 100
    ORDER BY share_pct DESC, holder
),
members AS (
    SELECT company, holder AS head, 1 AS depth
    FROM control WHERE holder NOT IN (SELECT company FROM control)
    UNION ALL
    SELECT c.company, m.head, m.depth + 1 FROM members m JOIN control c ON c.holder = m.company
)
SELECT company::VARCHAR AS company_id, holder::VARCHAR AS controller_id,
       head::VARCHAR AS top_parent_id, depth
FROM control LEFT JOIN members USING (company)
