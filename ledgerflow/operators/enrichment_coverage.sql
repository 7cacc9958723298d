-- uses: enrich, normalize_registry
SELECT e.matched, e.unmatched,
       CAST(CASE WHEN e.matched + e.unmatched > 0 THEN round(CAST(e.matched AS DECIMAL(20,0)) * 100 / (e.matched + e.unmatched), 1) ELSE 0 END AS DECIMAL(5,1)) AS matched_pct,
       CAST(CASE WHEN e.matched + e.unmatched > 0 THEN round(CAST(e.unmatched AS DECIMAL(20,0)) * 100 / (e.matched + e.unmatched), 1) ELSE 0 END AS DECIMAL(5,1)) AS unmatched_pct,
       r.surplus AS surplus_registry_rows
FROM (SELECT count(*) FILTER (WHERE has_registry) AS matched, count(*) FILTER (WHERE NOT has_registry) AS unmatched FROM enrich) e,
     (SELECT count(*) - count(DISTINCT tax_id) AS surplus FROM normalize_registry) r
