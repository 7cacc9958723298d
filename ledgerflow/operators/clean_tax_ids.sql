SELECT line_no, cnpj, regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits_only, trim(translate(cnpj, './-', '')) AS loader_form
FROM operator_registry
