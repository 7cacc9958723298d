-- uses: expense_history
SELECT r.request_id, h.tax_id, h.name, h.year, h.quarter, h.period, h.amount, h.rank
FROM api_requests r JOIN expense_history h ON trim(translate(r.cnpj, './-', '')) = h.tax_id
WHERE r.endpoint = '/api/operadoras/{cnpj}/despesas'
