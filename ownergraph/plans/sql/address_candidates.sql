-- The candidates of both passes for every record, numbered from the best.
-- uses: alias_patterns, address_rows, address_tokens, first_word_candidates
WITH part_matches AS (
    SELECT t.*, a.* FROM address_tokens t JOIN alias_patterns a ON token = alt_city_name
    WHERE unit = 'part'
),
candidates AS (
    SELECT 1 AS match_pass, dataset, id, source, address, city_id, alt_city_name, country_code
    FROM address_rows JOIN alias_patterns ON stated = country_code3
    WHERE dataset = 'leak' AND like_escape(searched, pattern, '\')
    UNION ALL
    SELECT if(dataset = 'leak', 2, 1), dataset, id, source, r.address, city_id, alt_city_name,
           country_code
    FROM part_matches JOIN address_rows r USING (dataset, id)
    WHERE dataset <> 'ownership'
    UNION ALL
    SELECT 1, dataset, id, 'openownership', address, city_id, alt_city_name, country_code
    FROM part_matches
    WHERE dataset = 'ownership' AND stated = country_code
    UNION ALL
    SELECT 2, 'ownership', id, 'openownership', address, city_id, alt_city_name, country_code
    FROM first_word_candidates
    UNION ALL
    SELECT 2, dataset, id, source, address, city_id, alt_city_name, country_code
    FROM address_rows JOIN alias_patterns ON like_escape(searched, pattern, '\')
    WHERE dataset = 'register'
)
SELECT *, row_number() OVER (
           PARTITION BY dataset, id, match_pass
           ORDER BY city_id, -length(alt_city_name), alt_city_name, address, country_code, source
       ) AS place
FROM candidates
