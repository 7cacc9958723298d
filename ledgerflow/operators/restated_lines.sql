-- uses: ledger_line_periods
WITH known AS (
  SELECT trim(reg_ans) AS registry_id, trim(cd_conta_contabil) AS account, year, quarter, vl_saldo_final AS text, ingested_at,
         row_number() OVER (ORDER BY ingested_at, l.archive_path, member_name, line_no) AS place,
         lower(regexp_extract(l.archive_path, '[^/]*$', 0)) LIKE 'retificacao\_%' ESCAPE '\' AS correction
  FROM ledger_lines l JOIN ledger_line_periods p ON l.archive_path = p.archive_path
  WHERE trim(reg_ans) <> '' AND trim(cd_conta_contabil) <> ''
), latest AS (
  SELECT * FROM known WHERE correction
  QUALIFY row_number() OVER (PARTITION BY registry_id, account, year, quarter ORDER BY place DESC) = 1
), pairs AS (
  SELECT o.registry_id, o.account, o.year, o.quarter, o.text AS original_text, c.text AS restated_text
  FROM known o JOIN latest c ON o.registry_id = c.registry_id AND o.account = c.account AND o.year = c.year AND o.quarter = c.quarter
  WHERE NOT o.correction AND o.ingested_at < c.ingested_at
  QUALIFY row_number() OVER (PARTITION BY o.registry_id, o.account, o.year, o.quarter ORDER BY o.place DESC) = 1
)
SELECT registry_id, account, year, quarter, original_text, @AMOUNT(original_text)@ AS original_amount,
       restated_text, @AMOUNT(restated_text)@ AS restated_amount,
       CASE WHEN trim(original_text) <> '' AND trim(restated_text) <> '' AND NOT @UNPARSED(original_text)@ AND NOT @UNPARSED(restated_text)@
            THEN CAST(@AMOUNT(restated_text)@ - @AMOUNT(original_text)@ AS DECIMAL(16,2)) END AS change
FROM pairs
