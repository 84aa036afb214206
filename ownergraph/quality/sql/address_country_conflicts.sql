-- uses: resolve_leak_addresses
WITH pieces AS (
    SELECT DISTINCT node_id::VARCHAR AS source_address_id,
           unnest(string_split(country_codes, ';')) AS code
    FROM leak_addresses
)
SELECT source_address_id, city_id, country_code3 AS resolved_code3,
       string_agg(code, ';' ORDER BY code) AS stated_codes
FROM resolve_leak_addresses JOIN pieces USING (source_address_id)
WHERE city_id IS NOT NULL AND code IN (SELECT country_code3 FROM countries)
GROUP BY ALL
HAVING bool_and(code IS DISTINCT FROM country_code3)
