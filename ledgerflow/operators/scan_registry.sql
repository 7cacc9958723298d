SELECT line_no AS seq, registro_operadora, cnpj, razao_social, modalidade, uf FROM operator_registry
