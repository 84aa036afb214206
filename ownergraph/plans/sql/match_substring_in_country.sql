-- uses: alias_patterns
SELECT DISTINCT node_id::VARCHAR AS node_id, city_id, alt_city_name,
       (dense_rank() OVER preference)::INT AS candidate_rank
FROM leak_addresses JOIN alias_patterns ON country_code3 = country_codes
WHERE like_escape(address, pattern, '\')
WINDOW preference AS (PARTITION BY node_id ORDER BY city_id, -length(alt_city_name), alt_city_name)
