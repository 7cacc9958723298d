SELECT * FROM (
  SELECT line_no AS seq, trim(translate(cnpj, './-', '')) AS tax_id,
         NULLIF(trim(registro_operadora), '') AS registry_id,
         coalesce(NULLIF(trim(razao_social), ''), 'NÃO INFORMADO') AS name,
         NULLIF(trim(modalidade), '') AS category,
         CASE WHEN upper(trim(uf)) IN ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA','PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO')
              THEN upper(trim(uf)) END AS state
  FROM operator_registry
) WHERE regexp_matches(tax_id, '^[0-9]{14}$')
