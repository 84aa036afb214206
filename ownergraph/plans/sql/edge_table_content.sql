-- The edge table less its own ids and those of addresses, whose order is open.
-- uses: accepted_edges
SELECT * EXCLUDE (slice, lacks_end, target) FROM accepted_edges
