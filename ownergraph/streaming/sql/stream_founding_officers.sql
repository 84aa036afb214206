SELECT DISTINCT registration_no::VARCHAR AS registration_no, person_id::VARCHAR AS person_id,
       make_timestamp(epoch_us(registered_at)) AS registered_at,
       make_timestamp(epoch_us(appointed_at)) AS appointed_at
FROM register_organisations JOIN register_persons USING (registration_no)
WHERE person_id IS NOT NULL
  AND appointed_at BETWEEN registered_at AND registered_at + INTERVAL 168 HOURS
