-- Assigning and source database with the default database, and the release stamp.
WITH d AS (SELECT file, line_no, text, string_split(text, chr(9)) AS f FROM gaf_line WHERE text <> '' AND NOT starts_with(text, '!'))
SELECT file, line_no, CASE WHEN coalesce(f[15], '') = '' THEN 'FX' ELSE f[15] END AS assigned_by,
       CASE WHEN coalesce(f[1], '') = '' THEN 'FX' ELSE f[1] END AS source_database,
       '2026-06-30' AS source_version
FROM d
