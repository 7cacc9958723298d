-- uses: normalize_registry
SELECT tax_id, seq, registry_id, category, state FROM (
  SELECT *, row_number() OVER (PARTITION BY tax_id ORDER BY seq) AS rn FROM normalize_registry
) WHERE rn = 1
