-- The address rows of all datasets: the text to store, the text to search and the stated country.
SELECT 'leak' AS dataset, NULL::BIGINT AS row_id, node_id AS id, sourceid AS source, address,
       address AS searched, country_codes AS stated
FROM leak_addresses
UNION ALL
SELECT 'ownership', address_id, statementid, 'openownership', address, address, country
FROM ownership_addresses
UNION ALL
SELECT 'register', NULL, address_seq_no, 'cyprus',
       if(list_count([territory, street, building]) >= if(corrected, 1, 3),
          concat_ws(', ', territory, street, building), NULL),
       territory, NULL
FROM register_addresses, rules
