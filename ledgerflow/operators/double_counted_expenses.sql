-- uses: ledger_line_periods, restated_lines
WITH kept AS (
  SELECT trim(reg_ans) AS entity_id, trim(cd_conta_contabil) AS account, year, quarter, @AMOUNT(vl_saldo_final)@ AS amount,
         row_number() OVER (PARTITION BY l.archive_path, member_name, line_no) AS copy
  FROM ledger_lines l JOIN ledger_line_periods p ON l.archive_path = p.archive_path
  WHERE trim(reg_ans) <> '' AND (trim(cd_conta_contabil) LIKE '41%' OR trim(cd_conta_contabil) LIKE '42%')
), accounts AS (
  SELECT entity_id, account, year, quarter, sum(amount) AS amount, coalesce(sum(amount) FILTER (WHERE copy > 1), 0) AS repeated
  FROM kept GROUP BY ALL
), parts AS (
  SELECT a.*, CASE WHEN r.registry_id IS NULL THEN 0 ELSE a.amount - a.repeated - r.restated_amount END AS superseded,
         EXISTS (SELECT 1 FROM accounts b WHERE b.entity_id = a.entity_id AND b.year = a.year AND b.quarter = a.quarter
                 AND b.account <> a.account AND starts_with(a.account, b.account)) AS has_parent
  FROM accounts a LEFT JOIN restated_lines r
    ON a.entity_id = r.registry_id AND a.account = r.account AND a.year = r.year AND a.quarter = r.quarter
)
SELECT entity_id, year, quarter, CAST(sum(amount) AS DECIMAL(25,2)) AS amount, CAST(sum(repeated) AS DECIMAL(25,2)) AS repeated,
       CAST(sum(superseded) AS DECIMAL(25,2)) AS superseded,
       CAST(sum(CASE WHEN has_parent THEN amount - repeated - superseded ELSE 0 END) AS DECIMAL(25,2)) AS nested,
       CAST(sum(CASE WHEN has_parent THEN 0 ELSE amount - repeated - superseded END) AS DECIMAL(25,2)) AS net
FROM parts GROUP BY entity_id, year, quarter
