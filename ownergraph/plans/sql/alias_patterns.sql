-- The aliases, each with the pattern that a text containing it fits.
SELECT DISTINCT city_id, alt_city_name, country_code, country_code3,
       format('%{}%', if(
           corrected, regexp_replace(alt_city_name, '[%_\\]', '\\\0', 'g'), alt_city_name
       )) AS pattern
FROM cities_alt_names, rules
WHERE alt_city_name IS NOT NULL
