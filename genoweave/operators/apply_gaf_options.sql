-- The first with/from id of each data line.
WITH d AS (SELECT file, line_no, text, string_split(text, chr(9)) AS f FROM gaf_line WHERE text <> '' AND NOT starts_with(text, '!'))
SELECT file, line_no, nullif(split_part(coalesce(f[8], ''), '|', 1), '') AS with_from FROM d
