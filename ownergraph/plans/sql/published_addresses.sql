-- The resolved addresses with their source ids as text.
-- uses: resolved_addresses
SELECT dataset, address, source, id::VARCHAR AS source_address_id, city_id, city, country_id,
       country_code, country_code3, country_name, match_pass
FROM resolved_addresses
