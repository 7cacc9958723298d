-- uses: ledger_line_periods
SELECT l.archive_path, l.member_name, l.line_no, trim(l.reg_ans) AS entity_id,
       'Operadora ' || trim(l.reg_ans) AS name, p.year, p.quarter, @AMOUNT(l.vl_saldo_final)@ AS amount
FROM ledger_lines l JOIN ledger_line_periods p ON l.archive_path = p.archive_path
WHERE trim(l.cd_conta_contabil) LIKE '41%' OR trim(l.cd_conta_contabil) LIKE '42%'
