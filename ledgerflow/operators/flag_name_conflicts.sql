-- uses: consolidate_staged_lines
SELECT c.entity_id, c.year, c.quarter, c.tax_id, coalesce(k.n > 1, false) AS name_conflict
FROM consolidate_staged_lines c
LEFT JOIN (SELECT tax_id, count(DISTINCT name) AS n FROM consolidate_staged_lines WHERE name IS NOT NULL GROUP BY tax_id) k
  ON c.tax_id = k.tax_id
