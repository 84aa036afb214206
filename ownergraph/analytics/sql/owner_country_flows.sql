-- uses: seats, residences, incorporations
SELECT home.country_code AS home_code, countries.country_code AS jurisdiction_code,
       count(DISTINCT (officer, company)) AS seats, count(DISTINCT officer) AS officers,
       count(DISTINCT company) AS companies
FROM seats
JOIN residences home ON party = officer AND home.country_code IS NOT NULL
JOIN incorporations USING (company)
JOIN countries ON countries.country_id = jurisdiction
GROUP BY ALL
