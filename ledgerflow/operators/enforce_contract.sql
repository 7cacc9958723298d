-- uses: clean_expenses, upsert_operators
SELECT tax_id, name, year, quarter, amount, len(reasons) = 0 AS accepted, reasons FROM (
  SELECT e.*, list_filter([
      CASE WHEN e.tax_id IS NULL THEN 'tax_id_null' END,
      CASE WHEN length(e.tax_id) > 14 THEN 'tax_id_length' END,
      CASE WHEN e.name IS NULL THEN 'name_null' END,
      CASE WHEN length(e.name) > 255 THEN 'name_length' END,
      CASE WHEN e.year IS NULL THEN 'year_null' END,
      CASE WHEN e.quarter IS NULL THEN 'quarter_null' END,
      CASE WHEN e.quarter NOT BETWEEN 1 AND 4 THEN 'quarter_range' END,
      CASE WHEN e.amount IS NULL THEN 'amount_null' END,
      CASE WHEN abs(e.amount) >= 10000000000000 THEN 'amount_range' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM upsert_operators o WHERE o.tax_id = e.tax_id) THEN 'orphan' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM clean_expenses e
)
