-- uses: published_rows
SELECT table_name, NULL AS reason, count(*) FILTER (WHERE len(reasons) = 0) AS n FROM published_rows GROUP BY table_name
UNION ALL
SELECT table_name, reason, count(*) FROM (SELECT table_name, unnest(reasons) AS reason FROM published_rows) GROUP BY table_name, reason
