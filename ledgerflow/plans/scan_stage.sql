-- uses: consolidate_staged_lines
SELECT tax_id, name, year, quarter, CAST(amount AS DECIMAL(25,2)) AS amount FROM consolidate_staged_lines
