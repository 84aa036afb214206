-- Each company with every party above it.
-- uses: holdings
WITH RECURSIVE above AS (
    SELECT company, holder FROM holdings
    UNION
    SELECT a.company, h.holder FROM above a JOIN holdings h ON h.company = a.holder
)
SELECT * FROM above
