-- uses: ledger_line_periods
SELECT raw, year, label, quarter, CASE WHEN year IS NOT NULL AND quarter IS NOT NULL THEN CAST(year AS VARCHAR) || '-Q' || CAST(quarter AS VARCHAR) END AS period
FROM (
  SELECT raw, year, label, CASE WHEN regexp_matches(label, '^[1-4]T$') THEN CAST(left(label, 1) AS INTEGER) END AS quarter
  FROM (
    SELECT DISTINCT split_part(l.member_name, '/', 1) AS raw, p.year,
           CASE WHEN regexp_matches(split_part(l.member_name, '/', 1), '[1-4]') THEN regexp_extract(split_part(l.member_name, '/', 1), '[1-4]') || 'T'
                ELSE upper(split_part(l.member_name, '/', 1)) END AS label
    FROM ledger_lines l LEFT JOIN ledger_line_periods p ON l.archive_path = p.archive_path
  )
)
