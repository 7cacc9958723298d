-- uses: attach_tax_ids, add_missing_operators
SELECT coalesce(o.tax_id, s.tax_id) AS tax_id, coalesce(o.name, s.name) AS name, coalesce(o.state, s.state) AS state,
       CAST(s.total AS DECIMAL(25,2)) AS total
FROM attach_tax_ids s LEFT JOIN add_missing_operators o ON s.tax_id = o.tax_id
WHERE @MATCH(o.name; 'saude')@ OR @MATCH(o.tax_id; 'saude')@ OR @MATCH(s.name; 'saude')@ OR @MATCH(s.tax_id; 'saude')@
