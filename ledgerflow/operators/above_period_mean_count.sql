-- uses: above_period_mean
SELECT count(DISTINCT tax_id) AS n_operators, 'Operadoras com despesas acima da média em 2+ trimestres' AS description
FROM above_period_mean
