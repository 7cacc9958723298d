-- uses: normalize_ledger
SELECT entity_id, name, year, quarter, CAST(sum(amount) AS DECIMAL(25,2)) AS amount
FROM normalize_ledger GROUP BY entity_id, name, year, quarter
