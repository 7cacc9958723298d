-- uses: clean_operators
SELECT tax_id,
       arg_max(registry_id, seq) FILTER (WHERE registry_id IS NOT NULL) AS registry_id,
       arg_max(name, seq) AS name,
       arg_max(category, seq) FILTER (WHERE category IS NOT NULL) AS category,
       arg_max(state, seq) FILTER (WHERE state IS NOT NULL) AS state
FROM clean_operators GROUP BY tax_id
