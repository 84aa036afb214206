-- uses: published_addresses
SELECT * EXCLUDE dataset FROM published_addresses WHERE dataset = 'leak'
