-- uses: address_pieces
WITH shared AS (
    SELECT alt_city_name, count(DISTINCT city_id) AS city_count, min(city_id) AS lowest_city_id
    FROM cities_alt_names WHERE alt_city_name <> ''
    GROUP BY ALL HAVING city_count > 1
),
shared_at_home AS (
    SELECT alt_city_name AS piece, country_code AS country, count(DISTINCT city_id) AS namesakes
    FROM cities_alt_names
    GROUP BY ALL HAVING namesakes > 1
)
SELECT shared.*, count(address_id) AS addresses, count(namesakes) AS still_ambiguous
FROM shared
LEFT JOIN address_pieces ON piece = alt_city_name
LEFT JOIN shared_at_home USING (piece, country)
GROUP BY ALL
