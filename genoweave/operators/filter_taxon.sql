-- Data lines of exactly one taxon in column 13.
WITH d AS (SELECT file, line_no, text, string_split(text, chr(9)) AS f FROM gaf_line WHERE text <> '' AND NOT starts_with(text, '!'))
SELECT file, line_no, text FROM d WHERE coalesce(f[13], '') = 'taxon:70001'
