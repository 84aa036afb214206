-- uses: alias_patterns
SELECT DISTINCT address_seq_no::VARCHAR AS address_seq_no, city_id, alt_city_name,
       (dense_rank() OVER preference)::INT AS candidate_rank
FROM register_addresses JOIN alias_patterns ON like_escape(territory, pattern, '\')
WINDOW preference AS (
    PARTITION BY address_seq_no ORDER BY city_id, -length(alt_city_name), alt_city_name
)
