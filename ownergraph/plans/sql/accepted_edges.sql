-- The edges that reach the edge table.
-- uses: loaded_edges
SELECT * EXCLUDE too_long FROM loaded_edges WHERE too_long IS NULL
