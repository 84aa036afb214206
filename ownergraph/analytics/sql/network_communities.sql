-- Odd steps label the companies and even steps the persons.
-- uses: register_seats
WITH RECURSIVE arcs AS (
    SELECT 0 AS parity, person AS voter, company AS member FROM register_seats
    UNION ALL SELECT 1, company, person FROM register_seats
),
labels AS (
    SELECT DISTINCT 0 AS step, person AS id, person AS label FROM register_seats
    UNION ALL
    SELECT step + 1, member, label
    FROM labels JOIN arcs ON voter = id AND parity = step % 2
    WHERE step < 20
    GROUP BY step, member, label
    QUALIFY row_number() OVER (PARTITION BY member ORDER BY count(*) DESC, label) = 1
)
SELECT if(step = 20, 'person', 'company') AS kind, id::VARCHAR AS member_id,
       label::VARCHAR AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM labels WHERE step >= 19
