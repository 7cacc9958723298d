-- uses: upsert_operators, clean_expenses
SELECT tax_id, registry_id, name, category, state, false AS is_stub FROM upsert_operators
UNION ALL
SELECT tax_id, NULL, first(name ORDER BY year, quarter, name), NULL, NULL, true
FROM clean_expenses WHERE tax_id NOT IN (SELECT tax_id FROM upsert_operators)
GROUP BY tax_id
