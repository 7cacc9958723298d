-- uses: consolidate_staged_lines
SELECT entity_id, year, quarter, tax_id, NOT @VALID_TAX_ID(tax_id)@ AS invalid_id,
       coalesce(amount = 0, false) AS zero_amount, coalesce(amount < 0, false) AS negative_amount,
       coalesce(name IS NULL OR trim(name) = '', true) AS empty_name
FROM consolidate_staged_lines
