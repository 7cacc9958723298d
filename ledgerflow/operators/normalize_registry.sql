SELECT * FROM (
  SELECT line_no AS seq, regexp_replace(cnpj, '[^0-9]', '', 'g') AS tax_id,
         NULLIF(trim(registro_operadora), '') AS registry_id,
         NULLIF(trim(modalidade), '') AS category, NULLIF(trim(uf), '') AS state
  FROM operator_registry
) WHERE tax_id IS NOT NULL AND tax_id <> ''
