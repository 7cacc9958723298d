-- uses: operator_details
SELECT r.request_id, d.tax_id IS NOT NULL AS found, d.tax_id, d.registry_id, d.name, d.category, d.state, d.total, d.mean, d.n_quarters
FROM api_requests r LEFT JOIN operator_details d ON trim(translate(r.cnpj, './-', '')) = d.tax_id
WHERE r.endpoint = '/api/operadoras/{cnpj}'
