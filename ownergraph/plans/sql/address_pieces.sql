-- The different trimmed pieces between the commas of each ownership address.
SELECT DISTINCT address_id, country, trim(unnest(string_split(address, ',')), ' ') AS piece
FROM ownership_addresses
