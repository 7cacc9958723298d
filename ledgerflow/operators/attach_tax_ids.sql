-- uses: summarize_cumulative, upsert_operators
SELECT s.name, s.state, o.tax_id, s.total, s.mean, s.stddev, s.n_rows
FROM summarize_cumulative s
LEFT JOIN (SELECT @FOLD(trim(name))@ AS k, state, min(tax_id) AS tax_id FROM upsert_operators GROUP BY ALL) o
  ON @FOLD(trim(s.name))@ = o.k AND upper(s.state) = o.state
