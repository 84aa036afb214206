-- uses: register_seats
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY person) AS seats FROM register_seats)
SELECT a.person::VARCHAR AS person_a, b.person::VARCHAR AS person_b, count(*) AS shared_companies,
       count(*) / (a.seats + b.seats - count(*)) AS overlap
FROM sized a JOIN sized b ON a.company = b.company AND a.person < b.person
GROUP BY a.person, b.person, a.seats, b.seats
HAVING count(*) > 1
