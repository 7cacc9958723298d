-- uses: clean_expenses, add_missing_operators
SELECT o.state, count(*) AS n_rows
FROM clean_expenses e JOIN add_missing_operators o ON e.tax_id = o.tax_id
WHERE o.state IS NOT NULL
GROUP BY o.state ORDER BY n_rows DESC, o.state LIMIT 5
