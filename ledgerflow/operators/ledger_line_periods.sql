-- The period of every distinct archive path of the staged ledger lines.
SELECT archive_path, year, quarter FROM (
  SELECT archive_path, @YEAR_OF_NAME@ AS year, @QUARTER_OF_NAME@ AS quarter FROM (
    SELECT archive_path,
           regexp_extract(archive_path, '[^/]*$', 0) AS name,
           TRY_CAST(NULLIF(regexp_extract(regexp_extract(archive_path, '^(.*)/[^/]*$', 1), '(^|/)([0-9]{4})/?$', 2), '') AS INTEGER) AS folder_year
    FROM (SELECT DISTINCT archive_path FROM ledger_lines)
  )
)
WHERE quarter BETWEEN 1 AND 4 AND year IS NOT NULL
