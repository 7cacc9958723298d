-- uses: consolidate_staged_lines, dedupe_registry
SELECT c.entity_id, c.year, c.quarter, regexp_replace(c.tax_id, '[^0-9]', '', 'g') AS clean_id, c.name,
       CAST(c.amount AS DECIMAL(25,2)) AS amount, r.registry_id, r.category, r.state, r.tax_id IS NOT NULL AS has_registry
FROM consolidate_staged_lines c
LEFT JOIN dedupe_registry r ON regexp_replace(c.tax_id, '[^0-9]', '', 'g') = r.tax_id
