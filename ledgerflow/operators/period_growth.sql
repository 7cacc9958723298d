-- uses: deaccumulate
SELECT tax_id, seq, year, quarter, current_delta, previous_delta,
       CASE WHEN previous_delta > 0 THEN CAST((current_delta - previous_delta) * 100 AS DOUBLE) / CAST(previous_delta AS DOUBLE) END AS growth_pct
FROM deaccumulate WHERE seq >= 2
