-- uses: leak_links
WITH homes AS (
    SELECT sourceid, src AS party, dst AS address
    FROM leak_links WHERE rel_type = 'registered_address'
),
seats AS (SELECT sourceid, src, dst FROM leak_links WHERE rel_type = 'officer_of' AND src <> dst)
SELECT sourceid, src::VARCHAR AS officer_id, dst::VARCHAR AS company_id,
       count(*) AS shared_addresses
FROM (
    SELECT seats.*, address FROM seats JOIN homes USING (sourceid) WHERE party = src
    INTERSECT
    SELECT seats.*, address FROM seats JOIN homes USING (sourceid) WHERE party = dst
)
GROUP BY ALL
