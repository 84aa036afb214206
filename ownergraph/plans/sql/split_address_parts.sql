-- uses: address_tokens
SELECT row_id AS address_id, unit, token FROM address_tokens WHERE dataset = 'ownership'
