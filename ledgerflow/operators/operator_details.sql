-- uses: add_missing_operators, attach_tax_ids, clean_expenses
SELECT o.tax_id, o.registry_id, o.name, o.category, o.state,
       CAST(coalesce(b.total, 0) AS DECIMAL(25,2)) AS total, CAST(coalesce(b.mean, 0) AS DECIMAL(25,2)) AS mean,
       CASE WHEN b.n_rows IS NOT NULL AND b.n_rows <> 0 THEN b.n_rows ELSE coalesce(f.n, 0) END AS n_quarters
FROM add_missing_operators o
LEFT JOIN (
  SELECT tax_id, total, mean, n_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY tax_id ORDER BY total DESC, mean ASC) AS rn FROM attach_tax_ids WHERE tax_id IS NOT NULL
  ) WHERE rn = 1
) b ON o.tax_id = b.tax_id
LEFT JOIN (SELECT tax_id, count(*) AS n FROM clean_expenses GROUP BY tax_id) f ON o.tax_id = f.tax_id
