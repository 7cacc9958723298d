-- uses: add_missing_operators
SELECT CAST(rn - 10 AS INTEGER) AS position, tax_id, registry_id, name, category, state, total_items,
       CAST(ceil(total_items / 10.0) AS BIGINT) AS total_pages
FROM (
  SELECT *, row_number() OVER (ORDER BY @FOLD(name)@, tax_id) AS rn, count(*) OVER () AS total_items
  FROM add_missing_operators WHERE @MATCH(name; 'saude')@ OR @MATCH(tax_id; 'saude')@
) WHERE rn BETWEEN 11 AND 20
