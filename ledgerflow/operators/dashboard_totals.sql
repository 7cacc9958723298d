-- uses: add_missing_operators, attach_tax_ids
SELECT (SELECT count(*) FROM add_missing_operators WHERE @MATCH(name; 'saude')@ OR @MATCH(tax_id; 'saude')@) AS n_operators,
       CAST(coalesce(sum(s.total), 0) AS DECIMAL(25,2)) AS sum_total,
       coalesce(avg(s.total), 0) AS mean_total
FROM attach_tax_ids s
WHERE s.tax_id IN (SELECT tax_id FROM add_missing_operators WHERE @MATCH(name; 'saude')@ OR @MATCH(tax_id; 'saude')@)
