-- uses: ledger_line_periods, restated_lines, enrich
WITH places AS (
  SELECT trim(reg_ans) AS entity_id, trim(cd_conta_contabil) AS account, year, quarter, min(@AMOUNT(vl_saldo_final)@) AS amount
  FROM ledger_lines l JOIN ledger_line_periods p ON l.archive_path = p.archive_path
  WHERE trim(reg_ans) <> '' AND (trim(cd_conta_contabil) LIKE '41%' OR trim(cd_conta_contabil) LIKE '42%')
  GROUP BY 1, 2, 3, 4, l.archive_path, member_name, line_no
), accounts AS (
  SELECT entity_id, account, year, quarter, sum(amount) AS amount FROM places GROUP BY ALL
), counted AS (
  SELECT a.entity_id, a.year, a.account, coalesce(r.restated_amount, a.amount) AS amount,
         (SELECT max(category) FROM enrich e WHERE e.entity_id = a.entity_id) AS category
  FROM accounts a LEFT JOIN restated_lines r
    ON a.entity_id = r.registry_id AND a.account = r.account AND a.year = r.year AND a.quarter = r.quarter
  WHERE a.quarter = (SELECT max(quarter) FROM accounts b WHERE b.entity_id = a.entity_id AND b.year = a.year)
), codes AS (SELECT DISTINCT category, year, account FROM counted)
SELECT c.category, c.year, c.account,
       (SELECT max(descricao) FROM ledger_lines l WHERE trim(l.cd_conta_contabil) = c.account AND trim(descricao) <> '') AS description,
       count(DISTINCT a.entity_id) AS n_operators,
       CAST(coalesce(sum(a.amount) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM counted b WHERE b.entity_id = a.entity_id AND b.year = a.year AND b.account <> a.account
           AND starts_with(a.account, b.account) AND starts_with(b.account, c.account))), 0) AS DECIMAL(25,2)) AS amount
FROM codes c JOIN counted a ON a.category IS NOT DISTINCT FROM c.category AND a.year = c.year AND starts_with(a.account, c.account)
GROUP BY c.category, c.year, c.account
