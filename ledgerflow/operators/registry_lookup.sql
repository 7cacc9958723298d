SELECT registry_id, arg_max(tax_id, line_no) AS tax_id, arg_max(name, line_no) AS name FROM (
  SELECT trim(registro_operadora) AS registry_id, trim(cnpj) AS tax_id, trim(razao_social) AS name, line_no
  FROM operator_registry
  WHERE trim(registro_operadora) <> '' AND trim(cnpj) <> '' AND trim(razao_social) <> ''
) GROUP BY registry_id
