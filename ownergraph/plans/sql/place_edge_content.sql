-- The edges from addresses to places, less the address ids.
-- uses: all_edges
SELECT * EXCLUDE (slice, lacks_end, target, rel_source_id) FROM all_edges WHERE slice = 'place'
