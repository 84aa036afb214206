-- The aliases that a statement proposes by a first word, with its addresses that hold them.
-- uses: alias_patterns, address_tokens
WITH proposed AS (
    SELECT DISTINCT t.id, a.*
    FROM address_tokens t
    JOIN alias_patterns a
      ON a.country_code = t.stated AND regexp_extract(a.alt_city_name, '^[^ ,]*') = t.token
    WHERE t.dataset = 'ownership' AND t.unit = 'word'
)
SELECT DISTINCT id, address, city_id, alt_city_name, country_code
FROM proposed JOIN ownership_addresses ON statementid = id
WHERE like_escape(address, pattern, '\')
