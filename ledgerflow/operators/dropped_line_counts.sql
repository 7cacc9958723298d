-- uses: ledger_line_periods
SELECT l.archive_path, count(*) AS n_lines,
       count(*) FILTER (WHERE p.year IS NULL) AS no_period,
       count(*) FILTER (WHERE p.year IS NOT NULL AND (trim(l.reg_ans) IS NULL OR trim(l.reg_ans) = '')) AS no_id,
       count(*) FILTER (WHERE @UNPARSED(l.vl_saldo_final)@) AS unparsed_amount
FROM ledger_lines l LEFT JOIN ledger_line_periods p ON l.archive_path = p.archive_path
WHERE trim(l.cd_conta_contabil) LIKE '41%' OR trim(l.cd_conta_contabil) LIKE '42%'
GROUP BY l.archive_path
