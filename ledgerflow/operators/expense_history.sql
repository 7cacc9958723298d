-- uses: clean_expenses, add_missing_operators
SELECT e.tax_id, CAST(row_number() OVER (PARTITION BY e.tax_id ORDER BY e.year DESC, e.quarter DESC, e.amount DESC) AS INTEGER) AS rank,
       o.name, e.year, e.quarter, CAST(e.year AS VARCHAR) || '-Q' || CAST(e.quarter AS VARCHAR) AS period, e.amount
FROM clean_expenses e JOIN add_missing_operators o ON e.tax_id = o.tax_id
