-- uses: residences
SELECT CASE grouping(country_code, city_id) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END
           AS geo_level,
       country_code, city_id,
       count(DISTINCT party) FILTER (party_type = 'entity') AS companies,
       count(DISTINCT party) FILTER (party_type = 'officer') AS officers
FROM residences WHERE party_type IN ('entity', 'officer')
GROUP BY ROLLUP (country_code, city_id)
