-- The address table less its ids, whose order is open.
-- uses: published_addresses
SELECT * EXCLUDE (dataset, match_pass) FROM published_addresses
