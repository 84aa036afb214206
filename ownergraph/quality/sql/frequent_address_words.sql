-- uses: address_rows
WITH words AS (SELECT unnest(regexp_extract_all(searched, '[^ ,]+')) AS word FROM address_rows)
SELECT word, count(*) AS occurrences, (SELECT count(*) FROM words) AS total_words
FROM words
GROUP BY word
HAVING 500 * occurrences >= (SELECT count(*) FROM words)
