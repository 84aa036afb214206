-- uses: holdings
WITH RECURSIVE captured(party, step) USING KEY (party) AS (
    SELECT DISTINCT source_node_id, 0
    FROM entity_jurisdictions WHERE feed = 'statement' AND jurisdiction = 'CY'
    UNION ALL
    SELECT company, (SELECT max(step) + 1 FROM captured)
    FROM holdings JOIN recurring.captured ON party = holder
    WHERE share_pct > 0 AND share_pct <= 100
      AND company NOT IN (SELECT party FROM recurring.captured)
    GROUP BY company
    HAVING sum(share_pct::DECIMAL(9, 6)) > 50
)
SELECT party::VARCHAR AS company_id, step FROM captured WHERE step > 0
