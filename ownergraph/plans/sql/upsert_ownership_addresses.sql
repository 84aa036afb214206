-- uses: resolve_ownership_addresses
WITH deliveries AS (
    SELECT DISTINCT statementid::VARCHAR AS source_address_id,
           year(make_timestamp(epoch_us(loaded_at)))
    FROM ownership_addresses
)
SELECT *
FROM resolve_ownership_addresses
JOIN (SELECT source_address_id, count(*)::INT AS batches FROM deliveries GROUP BY ALL)
     USING (source_address_id)
