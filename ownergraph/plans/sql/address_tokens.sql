-- Each address row once for each of its comma parts and words.
-- uses: address_rows
WITH units AS (
    SELECT *, 'part' AS unit, searched AS text FROM address_rows
    UNION ALL
    SELECT *, 'word', translate(searched, ' ', ',') FROM address_rows
)
SELECT dataset, row_id, id, address, stated, unit,
       trim(unnest(CASE
           WHEN text IS NULL THEN [NULL]
           WHEN suffix(text, ',') THEN string_split(text, ',')[:-2]
           WHEN contains(text, ',') OR corrected OR length(text) < 2 THEN string_split(text, ',')
           ELSE [text, text[2:]]
       END), ' ') AS token
FROM units, rules
