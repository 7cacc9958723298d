-- uses: consolidate_staged_lines
SELECT * FROM (
  SELECT trim(translate(tax_id, './-', '')) AS tax_id,
         coalesce(NULLIF(trim(name), ''), 'NÃO INFORMADO') AS name,
         CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter,
         TRY_CAST(amount AS DECIMAL(15,2)) AS amount
  FROM consolidate_staged_lines
) WHERE regexp_matches(tax_id, '^[0-9]{14}$')
