-- uses: residences, incorporations
WITH tenants AS (SELECT * FROM residences WHERE party_type = 'entity'),
totals AS (SELECT source, count(DISTINCT party) AS total FROM tenants GROUP BY ALL)
SELECT source, source_address_id, count(DISTINCT party) AS companies,
       count(DISTINCT jurisdiction) AS jurisdictions, companies / total AS share_of_source
FROM tenants JOIN totals USING (source) LEFT JOIN incorporations ON company = party
GROUP BY source, source_address_id, total
HAVING companies >= 10
