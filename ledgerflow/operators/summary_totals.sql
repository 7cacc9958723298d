-- uses: summarize_cumulative
SELECT count(*) AS n_groups, CAST(sum(total) AS DECIMAL(25,2)) AS sum_total,
       CASE WHEN count(*) > 0 THEN @ROUND2DIV(sum(total); count(*))@ END AS mean_total,
       count(DISTINCT state) AS n_states
FROM summarize_cumulative
