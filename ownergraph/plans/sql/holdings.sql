-- The latest statement on each company and holder, unless it ends the holding.
SELECT * FROM (
    SELECT DISTINCT ON (company, holder)
           subject_statement_id AS company, interest_statement_id AS holder, share_pct, stated_at
    FROM ownership_relationships
    WHERE company IS NOT NULL AND holder IS NOT NULL
    ORDER BY stated_at DESC NULLS LAST, loaded_at DESC NULLS LAST, share_pct DESC NULLS LAST
)
WHERE share_pct IS DISTINCT FROM 0
