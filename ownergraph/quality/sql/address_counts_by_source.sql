-- uses: resolved_addresses
SELECT source, count(*) AS addresses,
       count(*) FILTER (match_pass = 1) AS pass1_rows,
       count(*) FILTER (match_pass = 2) AS pass2_rows,
       count(country_id) FILTER (match_pass = 3) AS country_only,
       addresses - pass1_rows - pass2_rows - country_only AS unplaced,
       (pass1_rows + pass2_rows) / addresses AS city_rate
FROM resolved_addresses
GROUP BY source
