-- Data lines whose term is not on the blocked-terms list.
WITH d AS (SELECT file, line_no, text, string_split(text, chr(9)) AS f FROM gaf_line WHERE text <> '' AND NOT starts_with(text, '!')),
ids AS (SELECT regexp_extract(text, '^([^\t ]*)', 1) AS id FROM curation_list
        WHERE list = 'blocked_terms' AND NOT regexp_full_match(text, '\s*') AND NOT starts_with(text, '!'))
SELECT file, line_no FROM d WHERE coalesce(f[5], '') NOT IN (SELECT id FROM ids)
