-- uses: normalize_ledger, registry_lookup
SELECT t.entity_id,
       CASE WHEN r.registry_id IS NOT NULL THEN regexp_replace(r.tax_id, '[^0-9]', '', 'g') ELSE t.entity_id END AS tax_id,
       CASE WHEN r.registry_id IS NOT NULL THEN r.name ELSE 'Operadora ' || t.entity_id END AS name,
       t.year, t.quarter, t.amount
FROM (
  SELECT entity_id, year, quarter, CAST(sum(amount) AS DECIMAL(25,2)) AS amount
  FROM normalize_ledger WHERE entity_id IS NOT NULL AND entity_id <> ''
  GROUP BY entity_id, year, quarter
) t LEFT JOIN registry_lookup r ON t.entity_id = r.registry_id
