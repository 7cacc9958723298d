-- uses: upsert_operators
SELECT tax_id, registry_id, name, category, state FROM upsert_operators
WHERE @MATCH(name; 'saude')@ OR @MATCH(tax_id; 'saude')@
