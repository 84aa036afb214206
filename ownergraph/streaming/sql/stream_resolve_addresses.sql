-- uses: resolve_leak_addresses
SELECT * FROM resolve_leak_addresses
