WITH names AS (
    SELECT city_id, country_code3,
           regexp_extract_all(upper(strip_accents(alt_city_name)), '[\pL\p{Nd}]+')
               .array_to_string(' ') AS folded_alias
    FROM cities_alt_names SEMI JOIN cities USING (city_id)
),
texts AS (
    SELECT node_id, unnest(string_split(country_codes, ';')) AS country_code3,
           regexp_extract_all(upper(strip_accents(address)), '[\pL\p{Nd}]+')
               .array_to_string(' ') AS folded
    FROM leak_addresses
)
SELECT DISTINCT ON (node_id) node_id::VARCHAR AS node_id, city_id, folded_alias
FROM texts JOIN names USING (country_code3)
WHERE folded_alias <> '' AND contains(' ' || folded || ' ', ' ' || folded_alias || ' ')
ORDER BY length(folded_alias) DESC, city_id, folded_alias
