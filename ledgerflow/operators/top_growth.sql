-- uses: deaccumulate
SELECT tax_id, name, CAST(year AS VARCHAR) || '-Q' || CAST(quarter AS VARCHAR) AS period,
       CAST(current_delta AS DECIMAL(25,2)) AS quarter_expense,
       @ROUND2DIV((current_delta - previous_delta) * 100; previous_delta)@ AS growth_pct
FROM deaccumulate
WHERE seq >= 2 AND previous_delta > 0
ORDER BY (current_delta - previous_delta) * 100 / previous_delta DESC, tax_id, year, quarter
LIMIT 5
