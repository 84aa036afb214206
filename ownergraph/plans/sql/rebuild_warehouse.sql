-- uses: resolved_addresses, accepted_edges
SELECT 'addresses' AS table_name, source, count(*) AS row_count FROM resolved_addresses GROUP BY ALL
UNION ALL
SELECT 'relations', source, count(*) FROM accepted_edges GROUP BY ALL
