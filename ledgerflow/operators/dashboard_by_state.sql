-- uses: summary_view
SELECT state, CAST(sum(total) AS DECIMAL(25,2)) AS total, count(*) AS n_rows
FROM summary_view WHERE state IS NOT NULL GROUP BY state ORDER BY total DESC, state
