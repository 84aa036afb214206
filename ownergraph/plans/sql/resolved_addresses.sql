-- The resolved addresses of all datasets. Both passes are tried for every record, and the earlier
-- one whose winner the gazetteer lists counts.
-- uses: address_rows, address_candidates
WITH placed AS (
    SELECT DISTINCT ON (dataset, id)
           dataset, address, source, id, city_id, city_name AS city, countries.*, match_pass
    FROM address_candidates JOIN cities USING (city_id) JOIN countries USING (country_code)
    WHERE place = 1
    ORDER BY match_pass
),
outcomes AS (
    SELECT * FROM placed
    UNION ALL BY NAME
    SELECT dataset, source, id, c.*, 3 AS match_pass,
           if(dataset = 'ownership' AND NOT corrected, translate(address, ' ', ','), address)
               AS address
    FROM rules, (SELECT * FROM address_rows ANTI JOIN placed USING (dataset, id))
    LEFT JOIN countries c ON CASE dataset
        WHEN 'leak' THEN c.country_code3 = stated
        WHEN 'ownership' THEN c.country_code = stated
        ELSE c.country_code = 'CY'
    END
    WHERE dataset <> 'register' OR country_id IS NOT NULL
)
SELECT outcomes.*
FROM outcomes, rules
WHERE corrected OR dataset <> 'ownership' OR match_pass = 1
   OR id NOT IN (SELECT node_id FROM leak_addresses)
