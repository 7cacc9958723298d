SELECT line_no, cnpj, @VALID_TAX_ID(cnpj)@ AS valid FROM operator_registry
