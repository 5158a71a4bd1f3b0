-- Data lines of annotation files split into the seventeen positional columns.
WITH d AS (SELECT file, line_no, text, string_split(text, chr(9)) AS f FROM gaf_line WHERE text <> '' AND NOT starts_with(text, '!'))
SELECT file, line_no, coalesce(f[1], '') AS db, coalesce(f[2], '') AS db_object_id, coalesce(f[3], '') AS symbol,
       coalesce(f[4], '') AS qualifier, coalesce(f[5], '') AS term_id, coalesce(f[6], '') AS reference,
       coalesce(f[7], '') AS evidence_code, coalesce(f[8], '') AS with_from, coalesce(f[9], '') AS aspect,
       coalesce(f[10], '') AS object_name, coalesce(f[11], '') AS synonyms, coalesce(f[12], '') AS object_type,
       coalesce(f[13], '') AS taxon, coalesce(f[14], '') AS date, coalesce(f[15], '') AS assigned_by,
       coalesce(f[16], '') AS extension, coalesce(f[17], '') AS product_form_id
FROM d
