-- uses: holding_closure
SELECT company::VARCHAR AS party_id, min(holder)::VARCHAR AS ring_id, count(*) AS ring_size
FROM (FROM holding_closure INTERSECT SELECT holder, company FROM holding_closure)
GROUP BY company
