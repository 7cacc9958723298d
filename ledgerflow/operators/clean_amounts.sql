SELECT archive_path, member_name, line_no, vl_saldo_final AS raw,
       @AMOUNT(vl_saldo_final)@ AS amount, @UNPARSED(vl_saldo_final)@ AS unparsed
FROM ledger_lines
