-- uses: register_seats
WITH RECURSIVE peeled AS (
    SELECT person, company, 0 AS step, -1::BIGINT AS size_before FROM register_seats
    UNION ALL
    SELECT person, company, step + 1, count(*) OVER ()
    FROM peeled
    QUALIFY count(*) OVER () <> size_before
        AND count(*) OVER (PARTITION BY person) >= 5 AND count(*) OVER (PARTITION BY company) >= 2
),
core AS (SELECT * FROM peeled QUALIFY count(*) OVER (PARTITION BY step) = size_before),
marked AS (
    SELECT unnest(['person', 'company']) AS kind,
           unnest([person, company])::VARCHAR AS member_id, step
    FROM register_seats LEFT JOIN core USING (person, company)
)
SELECT kind, member_id, count(step) AS core_seats, count(*) AS all_seats
FROM marked GROUP BY ALL HAVING core_seats > 0
