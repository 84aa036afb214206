-- uses: published_addresses
SELECT source, match_pass, source_address_id, address, city_id,
       count(*) OVER stratum AS stratum_rows
FROM published_addresses
WHERE match_pass < 3
WINDOW stratum AS (PARTITION BY source, match_pass)
QUALIFY row_number() OVER (stratum ORDER BY sha256(source_address_id), city_id, address) <= 50
