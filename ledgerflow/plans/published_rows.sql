-- uses: add_missing_operators, clean_expenses, attach_tax_ids
-- The three tables' rows with their rejection reasons.
SELECT 'operators' AS table_name, list_filter([
    CASE WHEN tax_id IS NULL THEN 'tax_id_null' END,
    CASE WHEN length(tax_id) > 14 THEN 'tax_id_length' END,
    CASE WHEN length(registry_id) > 6 THEN 'registry_id_length' END,
    CASE WHEN name IS NULL THEN 'name_null' END,
    CASE WHEN length(name) > 255 THEN 'name_length' END,
    CASE WHEN length(category) > 100 THEN 'category_length' END,
    CASE WHEN length(state) > 2 THEN 'state_length' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM add_missing_operators
UNION ALL
SELECT 'expenses', list_filter([
    CASE WHEN e.tax_id IS NULL THEN 'tax_id_null' END,
    CASE WHEN length(e.tax_id) > 14 THEN 'tax_id_length' END,
    CASE WHEN e.name IS NULL THEN 'name_null' END,
    CASE WHEN length(e.name) > 255 THEN 'name_length' END,
    CASE WHEN e.year IS NULL THEN 'year_null' END,
    CASE WHEN e.quarter IS NULL THEN 'quarter_null' END,
    CASE WHEN e.quarter NOT BETWEEN 1 AND 4 THEN 'quarter_range' END,
    CASE WHEN e.amount IS NULL THEN 'amount_null' END,
    CASE WHEN abs(e.amount) >= 10000000000000 THEN 'amount_range' END,
    CASE WHEN NOT EXISTS (
        SELECT 1 FROM add_missing_operators o
        WHERE o.tax_id = e.tax_id AND o.name IS NOT NULL AND length(o.name) <= 255 AND coalesce(length(o.registry_id), 0) <= 6
          AND coalesce(length(o.category), 0) <= 100 AND coalesce(length(o.state), 0) <= 2
      ) THEN 'orphan' END
  ], lambda x: x IS NOT NULL)
FROM clean_expenses e
UNION ALL
SELECT 'summaries', list_filter([
    CASE WHEN length(tax_id) > 14 THEN 'tax_id_length' END,
    CASE WHEN name IS NULL THEN 'name_null' END,
    CASE WHEN length(name) > 255 THEN 'name_length' END,
    CASE WHEN state IS NULL THEN 'state_null' END,
    CASE WHEN length(state) > 2 THEN 'state_length' END,
    CASE WHEN total IS NULL THEN 'total_null' END,
    CASE WHEN abs(total) >= 10000000000000 THEN 'total_range' END,
    CASE WHEN mean IS NULL THEN 'mean_null' END,
    CASE WHEN abs(mean) >= 10000000000000 THEN 'mean_range' END,
    CASE WHEN abs(stddev) >= 10000000000000 THEN 'stddev_range' END,
    CASE WHEN n_rows IS NULL THEN 'n_quarters_null' END
  ], lambda x: x IS NOT NULL)
FROM attach_tax_ids
