-- uses: add_missing_operators
WITH req AS (
  SELECT request_id, coalesce(busca, '') AS term,
         CAST(CASE WHEN page IS NULL THEN 1 ELSE TRY_CAST(trim(page) AS INTEGER) END AS BIGINT) AS pg,
         CAST(CASE WHEN "limit" IS NULL THEN 10 ELSE TRY_CAST(trim("limit") AS INTEGER) END AS BIGINT) AS lim,
         (page IS NULL OR regexp_matches(page, '^\s*[+-]?[0-9]{1,9}\s*$'))
           AND ("limit" IS NULL OR regexp_matches("limit", '^\s*[+-]?[0-9]{1,9}\s*$')) AS numeric_ok
  FROM api_requests WHERE endpoint = '/api/operadoras'
), v AS (
  SELECT *, coalesce(numeric_ok AND pg >= 1 AND lim BETWEEN 1 AND 100, false) AS valid FROM req
), terms AS (
  SELECT DISTINCT term FROM v WHERE valid
), m AS (
  SELECT t.term, o.tax_id, o.name, o.state,
         row_number() OVER (PARTITION BY t.term ORDER BY @FOLD(o.name)@, o.tax_id) AS rk,
         count(*) OVER (PARTITION BY t.term) AS total_items
  FROM terms t JOIN add_missing_operators o
    ON t.term = '' OR @MATCH(o.name; t.term)@
       OR (translate(t.term, './-', '') <> '' AND @MATCH(o.tax_id; translate(t.term, './-', ''))@)
), tot AS (
  SELECT DISTINCT term, total_items FROM m
)
SELECT v.request_id, true AS valid, CAST(m.rk - (v.pg - 1) * v.lim AS INTEGER) AS position,
       m.tax_id, m.name, m.state, m.total_items, (m.total_items + v.lim - 1) // v.lim AS total_pages
FROM v JOIN m ON v.term = m.term AND m.rk > (v.pg - 1) * v.lim AND m.rk <= v.pg * v.lim
WHERE v.valid
UNION ALL
SELECT v.request_id, true, NULL, NULL, NULL, NULL, coalesce(tot.total_items, 0),
       (coalesce(tot.total_items, 0) + v.lim - 1) // v.lim
FROM v LEFT JOIN tot ON v.term = tot.term
WHERE v.valid AND (v.pg - 1) * v.lim >= coalesce(tot.total_items, 0)
UNION ALL
SELECT request_id, false, NULL, NULL, NULL, NULL, NULL, NULL FROM v WHERE NOT valid
