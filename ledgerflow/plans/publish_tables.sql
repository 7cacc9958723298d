-- uses: published_rows
SELECT table_name, count(*) FILTER (WHERE len(reasons) = 0) AS n_rows FROM published_rows GROUP BY table_name
