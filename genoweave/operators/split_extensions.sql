-- Extension items of column 16 with group and position.
WITH d AS (SELECT file, line_no, text, string_split(text, chr(9)) AS f FROM gaf_line WHERE text <> '' AND NOT starts_with(text, '!')),
g AS (SELECT file, line_no, unnest(string_split(f[16], '|')) AS grp_text,
             generate_subscripts(string_split(f[16], '|'), 1) - 1 AS grp
      FROM d WHERE coalesce(f[16], '') <> ''),
i AS (SELECT file, line_no, grp, unnest(string_split(grp_text, ',')) AS item,
             generate_subscripts(string_split(grp_text, ','), 1) - 1 AS pos FROM g)
SELECT file, line_no, CAST(grp AS INTEGER) AS grp, CAST(pos AS INTEGER) AS pos,
       CASE WHEN regexp_matches(item, '^[^(]*\(.*\)') THEN trim(split_part(item, '(', 1)) END AS relation,
       CASE WHEN regexp_matches(item, '^[^(]*\(.*\)') THEN regexp_extract(item, '^[^(]*\((.*)\)', 1) ELSE item END AS value
FROM i
