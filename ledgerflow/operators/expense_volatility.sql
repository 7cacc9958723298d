-- uses: clean_expenses, upsert_operators
WITH totals AS (
  SELECT tax_id, year, quarter, sum(amount) AS total FROM clean_expenses GROUP BY ALL
), quarters AS (
  SELECT t.tax_id, t.total - CASE WHEN t.quarter = 1 THEN 0 ELSE b.total END AS expense
  FROM totals t LEFT JOIN totals b ON t.tax_id = b.tax_id AND t.year = b.year AND t.quarter = b.quarter + 1
), found AS (
  SELECT tax_id, count(*) AS n_quarters, CAST(sum(expense) AS DOUBLE) / count(*) AS mean, stddev_samp(CAST(expense AS DOUBLE)) AS stddev
  FROM quarters WHERE expense IS NOT NULL GROUP BY tax_id
)
SELECT f.tax_id, o.name, o.state, n_quarters, mean, stddev,
       CASE WHEN n_quarters = 1 THEN NULL WHEN mean > 0 THEN stddev / mean * 100 ELSE 0 END AS variation
FROM found f LEFT JOIN upsert_operators o ON f.tax_id = o.tax_id
