-- uses: all_edges
SELECT * EXCLUDE (slice, lacks_end, target) FROM all_edges WHERE slice = 'leak'
