-- DuckDB counts edits in bytes, so the one edit is spelt out here in code points.
-- uses: address_pieces
WITH names AS (
    SELECT city_id, alt_city_name, country_code AS country
    FROM cities_alt_names WHERE city_id IS NOT NULL
),
matched AS (
    SELECT address_id FROM address_pieces JOIN names USING (country) WHERE piece = alt_city_name
),
similar_in_length AS MATERIALIZED (
    SELECT address_id, city_id, alt_city_name, piece
    FROM address_pieces ANTI JOIN matched USING (address_id) JOIN names USING (country)
    WHERE least(length(piece), length(alt_city_name)) >= 5
      AND abs(length(piece) - length(alt_city_name)) <= 1
      AND (piece[1] = alt_city_name[1] OR piece[-1] = alt_city_name[-1])
)
SELECT DISTINCT ON (address_id) *
FROM similar_in_length
WHERE list_bool_or([
    left(piece, i) = left(alt_city_name, i)
    AND (piece[i + 2:] IN (alt_city_name[i + 1:], alt_city_name[i + 2:])
         OR piece[i + 1:] = alt_city_name[i + 2:])
    FOR i IN range(length(piece) + 1)
])
ORDER BY city_id, alt_city_name, piece
