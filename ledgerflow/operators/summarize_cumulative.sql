-- uses: enrich
SELECT name, state, CAST(max(amount) AS DECIMAL(25,2)) AS total, count(*) AS n_rows,
       CAST(min(amount) AS DECIMAL(25,2)) AS min_amount, CAST(max(amount) AS DECIMAL(25,2)) AS max_amount,
       @ROUND2DIV(max(amount); count(*))@ AS mean,
       CAST(0 AS DECIMAL(25,2)) AS stddev, CAST(0 AS DECIMAL(25,2)) AS variation
FROM enrich WHERE state IS NOT NULL GROUP BY name, state
