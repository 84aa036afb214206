WITH marked AS (
    SELECT person_id, registration_no, make_timestamp(epoch_us(appointed_at)) AS moment,
           moment > lag(moment) OVER (PARTITION BY person_id ORDER BY moment) + INTERVAL 24 HOURS
               AS after_gap
    FROM register_persons WHERE COLUMNS(*) IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY person_id ORDER BY moment) AS burst
    FROM marked
)
SELECT person_id::VARCHAR AS person_id, min(moment) AS first_at, max(moment) AS last_at,
       count(DISTINCT registration_no) AS companies
FROM numbered
GROUP BY person_id, burst
HAVING companies >= 5
