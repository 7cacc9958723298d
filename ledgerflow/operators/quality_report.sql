-- uses: validate_records, flag_name_conflicts
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE v.id_valid) AS n_valid_id,
       count(*) FILTER (WHERE NOT v.id_valid) AS n_invalid_id,
       count(*) FILTER (WHERE v.negative) AS n_negative,
       count(*) FILTER (WHERE v.zero) AS n_zero,
       count(*) FILTER (WHERE NOT v.name_ok) AS n_blank_name,
       count(*) FILTER (WHERE v.record_valid) AS n_record_valid,
       count(DISTINCT f.tax_id) FILTER (WHERE f.name_conflict) AS n_conflicting_ids
FROM validate_records v JOIN flag_name_conflicts f
  ON v.entity_id = f.entity_id AND v.year = f.year AND v.quarter = f.quarter
