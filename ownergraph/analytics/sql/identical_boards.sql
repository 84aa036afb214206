-- uses: register_seats
WITH boards AS (
    SELECT company, list(person ORDER BY person) AS board FROM register_seats GROUP BY ALL
)
SELECT company::VARCHAR AS registration_no, (min(company) OVER twins)::VARCHAR AS group_id,
       len(board) AS board_size, count(*) OVER twins AS group_size
FROM boards WHERE len(board) > 1
WINDOW twins AS (PARTITION BY board)
QUALIFY group_size > 1
