-- uses: first_word_candidates
SELECT id::VARCHAR AS statementid, * EXCLUDE id FROM first_word_candidates
