-- uses: consolidate, registry_lookup
SELECT c.entity_id, c.year, c.quarter, r.registry_id IS NOT NULL AS matched,
       CASE WHEN r.registry_id IS NOT NULL THEN regexp_replace(r.tax_id, '[^0-9]', '', 'g')
            ELSE regexp_replace(c.entity_id, '[^0-9]', '', 'g') END AS tax_id,
       CASE WHEN r.registry_id IS NOT NULL THEN r.name ELSE c.name END AS name,
       c.amount
FROM consolidate c LEFT JOIN registry_lookup r ON c.entity_id = r.registry_id
