WITH filings AS (
    SELECT DISTINCT ON (company_id, holder_id, valid_from)
           subject_statement_id::VARCHAR AS company_id, interest_statement_id::VARCHAR AS holder_id,
           make_timestamp(epoch_us(stated_at)) AS valid_from, share_pct
    FROM ownership_relationships
    WHERE company_id IS NOT NULL AND holder_id IS NOT NULL AND stated_at IS NOT NULL
    ORDER BY loaded_at DESC NULLS LAST, share_pct DESC NULLS LAST
),
changes AS (
    SELECT * FROM filings
    QUALIFY [share_pct] IS DISTINCT FROM
            lag([share_pct]) OVER (PARTITION BY company_id, holder_id ORDER BY valid_from)
)
SELECT company_id, holder_id, valid_from,
       lead(valid_from) OVER (PARTITION BY company_id, holder_id ORDER BY valid_from) AS valid_to,
       share_pct
FROM changes
