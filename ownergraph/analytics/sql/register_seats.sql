SELECT DISTINCT person_id AS person, registration_no AS company
FROM register_persons WHERE person IS NOT NULL AND company IS NOT NULL
