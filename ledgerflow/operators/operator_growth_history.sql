-- uses: deaccumulate
SELECT tax_id, seq, name, CAST(year AS VARCHAR) || '-Q' || CAST(quarter AS VARCHAR) AS period, amount, current_delta, previous_delta,
       CASE WHEN previous_delta > 0 THEN @ROUND2DIV((current_delta - previous_delta) * 100; previous_delta)@ END AS growth_pct
FROM deaccumulate
