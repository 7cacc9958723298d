-- uses: summarize_cumulative
SELECT state, CAST(sum(total) AS DECIMAL(25,2)) AS total FROM summarize_cumulative GROUP BY state ORDER BY total DESC, state LIMIT 5
