SELECT address_seq_no::VARCHAR AS address_seq_no,
       (make_timestamp(epoch_us(registered_at))::DATE - days_back::INT)::TIMESTAMP AS window_start,
       count(DISTINCT registration_no) AS companies
FROM register_organisations, range(7) week(days_back)
WHERE address_seq_no IS NOT NULL AND registered_at IS NOT NULL
GROUP BY ALL
HAVING companies >= 5
