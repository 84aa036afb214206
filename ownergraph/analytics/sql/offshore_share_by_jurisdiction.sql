-- uses: residences, incorporations
WITH judged AS (
    SELECT company, jurisdiction, bool_and(country_id <> jurisdiction) AS is_abroad
    FROM incorporations LEFT JOIN residences ON party = company
    GROUP BY ALL
)
SELECT country_code, count(*) AS companies, count(is_abroad) AS located,
       count(*) FILTER (is_abroad) AS abroad, abroad / nullif(located, 0) AS abroad_share
FROM judged JOIN countries ON country_id = jurisdiction
GROUP BY country_code
