-- Qualifier flags from column 4.
WITH d AS (SELECT file, line_no, text, string_split(text, chr(9)) AS f FROM gaf_line WHERE text <> '' AND NOT starts_with(text, '!'))
SELECT file, line_no,
       list_contains(string_split(coalesce(f[4], ''), '|'), 'NOT') AS is_not,
       list_contains(string_split(coalesce(f[4], ''), '|'), 'contributes_to') AS contributes_to,
       list_contains(string_split(coalesce(f[4], ''), '|'), 'colocalizes_with') AS colocalizes_with
FROM d
