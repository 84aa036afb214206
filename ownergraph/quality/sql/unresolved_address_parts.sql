-- uses: address_pieces
WITH matched AS (
    SELECT address_id
    FROM address_pieces JOIN cities_alt_names ON piece = alt_city_name AND country = country_code
)
SELECT country, piece, count(*) AS addresses,
       (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, piece))::INT AS piece_rank
FROM address_pieces ANTI JOIN matched USING (address_id)
WHERE country IS NOT NULL AND regexp_full_match(piece, '[^0-9]+')
GROUP BY country, piece
QUALIFY piece_rank <= 20
