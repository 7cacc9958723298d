-- uses: consolidate_staged_lines
SELECT entity_id, tax_id, name, CAST(year AS VARCHAR) AS year, CAST(quarter AS VARCHAR) AS quarter, CAST(amount AS VARCHAR) AS amount
FROM consolidate_staged_lines
