-- uses: clean_expenses
SELECT tax_id, min(e.name) AS name,
       count(*) FILTER (WHERE e.amount * m.n > m.s) AS periods_above,
       count(*) AS n_rows,
       @ROUND2DIV(sum(e.amount); count(*))@ AS mean
FROM clean_expenses e
JOIN (SELECT year, quarter, sum(amount) AS s, count(*) AS n FROM clean_expenses GROUP BY year, quarter) m
  ON e.year = m.year AND e.quarter = m.quarter
GROUP BY tax_id, @FOLD(e.name)@
HAVING count(*) FILTER (WHERE e.amount * m.n > m.s) >= 2
ORDER BY periods_above DESC, mean DESC, tax_id
