-- uses: clean_expenses
SELECT tax_id, CAST(seq AS INTEGER) AS seq, name, year, quarter, amount,
       CAST(amount - coalesce(l1, 0) AS DECIMAL(25,2)) AS current_delta,
       CAST(coalesce(l1, 0) - coalesce(l2, 0) AS DECIMAL(25,2)) AS previous_delta
FROM (
  SELECT *, row_number() OVER w AS seq, lag(amount, 1) OVER w AS l1, lag(amount, 2) OVER w AS l2
  FROM clean_expenses WHERE amount > 0
  WINDOW w AS (PARTITION BY tax_id ORDER BY year, quarter, amount, name)
)
