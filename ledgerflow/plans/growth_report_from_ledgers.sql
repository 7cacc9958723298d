-- uses: top_growth
SELECT * FROM top_growth
