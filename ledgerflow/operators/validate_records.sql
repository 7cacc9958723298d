-- uses: consolidate_staged_lines
SELECT entity_id, year, quarter, regexp_replace(tax_id, '[^0-9]', '', 'g') AS clean_id,
       @VALID_TAX_ID(tax_id)@ AS id_valid,
       coalesce(amount > 0, false) AS positive, coalesce(amount = 0, false) AS zero, coalesce(amount < 0, false) AS negative,
       coalesce(trim(name) <> '', false) AS name_ok,
       @VALID_TAX_ID(tax_id)@ AND coalesce(amount > 0, false) AND coalesce(trim(name) <> '', false) AS record_valid
FROM consolidate_staged_lines
