-- uses: clean_expenses, add_missing_operators
SELECT o.state, count(DISTINCT e.tax_id) AS n_operators, CAST(sum(e.amount) AS DECIMAL(25,2)) AS total,
       @ROUND2DIV(sum(e.amount); count(*))@ AS row_mean,
       @ROUND2DIV(sum(e.amount); count(DISTINCT e.tax_id))@ AS operator_mean
FROM clean_expenses e JOIN add_missing_operators o ON e.tax_id = o.tax_id
WHERE o.state IS NOT NULL
GROUP BY o.state ORDER BY total DESC, o.state LIMIT 5
