-- uses: add_missing_operators, attach_tax_ids
WITH req AS (
  SELECT request_id, coalesce(busca, '') AS term FROM api_requests WHERE endpoint = '/api/estatisticas'
), terms AS (
  SELECT DISTINCT term FROM req
), mo AS (
  SELECT t.term, o.tax_id FROM terms t JOIN add_missing_operators o
    ON t.term = '' OR @MATCH(o.name; t.term)@ OR @MATCH(o.tax_id; t.term)@
), n AS (
  SELECT term, count(*) AS n_operators FROM mo GROUP BY term
), money AS (
  SELECT mo.term, sum(s.total) AS sum_total, avg(s.total) AS mean_total
  FROM mo JOIN attach_tax_ids s ON mo.tax_id = s.tax_id WHERE mo.term <> '' GROUP BY mo.term
  UNION ALL
  SELECT '', sum(total), avg(total) FROM attach_tax_ids
), view AS (
  SELECT s.name AS s_name, s.tax_id AS s_tax_id, s.total, coalesce(o.state, s.state) AS state,
         o.name AS o_name, o.tax_id AS o_tax_id
  FROM attach_tax_ids s LEFT JOIN add_missing_operators o ON s.tax_id = o.tax_id
), vt AS (
  SELECT t.term, v.state, v.total FROM terms t JOIN view v
    ON t.term = '' OR @MATCH(v.o_name; t.term)@ OR @MATCH(v.o_tax_id; t.term)@
       OR @MATCH(v.s_name; t.term)@ OR @MATCH(v.s_tax_id; t.term)@
), st AS (
  SELECT term, state, sum(total) AS state_total FROM vt WHERE state IS NOT NULL GROUP BY term, state
), top AS (
  SELECT term, state, state_total FROM (
    SELECT *, row_number() OVER (PARTITION BY term ORDER BY state_total DESC, state) AS rn FROM st
  ) WHERE rn = 1
)
SELECT r.request_id, coalesce(n.n_operators, 0) AS n_operators,
       CAST(coalesce(m.sum_total, 0) AS DECIMAL(25,2)) AS sum_total, coalesce(m.mean_total, 0) AS mean_total,
       tp.state AS top_state, CAST(tp.state_total AS DECIMAL(25,2)) AS top_state_total
FROM req r LEFT JOIN n ON r.term = n.term LEFT JOIN money m ON r.term = m.term LEFT JOIN top tp ON r.term = tp.term
