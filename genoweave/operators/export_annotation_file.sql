-- Annotations of genes and their RNAs to the three role vocabularies, as annotation-file columns.
WITH typed AS (SELECT p.*, t.name AS type FROM prop p JOIN term t ON t.cvterm_id = p.type_id),
gene AS (SELECT * FROM feature WHERE type_id IN (SELECT cvterm_id FROM term WHERE name = 'gene')),
owner AS (
  SELECT feature_id AS f, feature_id AS g FROM gene
  UNION
  SELECT r.feature_id, e.object_id FROM feature r JOIN feature_edge e ON e.subject_id = r.feature_id
  WHERE r.type_id IN (SELECT cvterm_id FROM term WHERE name LIKE '%RNA')
    AND e.type_id IN (SELECT cvterm_id FROM term WHERE name = 'part_of')),
base AS (
  SELECT cvterm_id AS c, cvterm_id AS b FROM term WHERE cv_name <> 'annotation extension terms'
  UNION
  SELECT x.cvterm_id, e.object_id FROM term x JOIN term_edge e ON e.subject_id = x.cvterm_id
  WHERE x.cv_name = 'annotation extension terms' AND e.type_id IN (SELECT cvterm_id FROM term WHERE name = 'is_a')),
about AS (
  SELECT owner_id AS id,
         coalesce(string_agg(DISTINCT value, '|' ORDER BY value) FILTER (type = 'with'), '') AS with_from,
         min(strftime(coalesce(try_strptime(trim(value), '%Y%m%d'), try_strptime(trim(value), '%Y-%m-%d'),
                               try_strptime(trim(value), '%d %b %Y')), '%Y%m%d')) FILTER (type = 'date') AS date,
         min(trim(value)) FILTER (type = 'assigned_by' AND trim(value) <> '') AS assigned_by
  FROM typed WHERE owner = 'annotation' GROUP BY owner_id),
taxon AS (SELECT owner_id AS o, min(value) AS taxon FROM typed WHERE owner = 'organism' AND type = 'taxon_id' GROUP BY owner_id)
SELECT DISTINCT g.uniquename AS db_object_id, coalesce(g.name, g.uniquename) AS symbol,
       CASE WHEN a.is_not THEN 'NOT|' ELSE '' END
         || CASE t.cv_name WHEN 'biological_process' THEN 'involved_in' WHEN 'molecular_function' THEN 'enables'
            ELSE 'located_in' END AS qualifier,
       t.accession AS term_id, pub.uniquename AS reference, e.value AS evidence_code, about.with_from,
       CASE t.cv_name WHEN 'biological_process' THEN 'P' WHEN 'molecular_function' THEN 'F' ELSE 'C' END AS aspect,
       'taxon:' || taxon.taxon AS taxon, about.date, coalesce(about.assigned_by, 'FX') AS assigned_by
FROM annotation a JOIN base ON base.c = a.cvterm_id JOIN term t ON t.cvterm_id = base.b
JOIN owner ON owner.f = a.feature_id JOIN gene g ON g.feature_id = owner.g
JOIN typed e ON e.owner = 'annotation' AND e.type = 'evidence' AND e.owner_id = a.feature_cvterm_id AND e.value IS NOT NULL
JOIN about ON about.id = a.feature_cvterm_id JOIN taxon ON taxon.o = g.organism_id
LEFT JOIN pub ON pub.pub_id = a.pub_id
WHERE t.cv_name IN ('biological_process', 'molecular_function', 'cellular_component')
  AND t.accession IS NOT NULL AND about.date IS NOT NULL AND taxon.taxon IS NOT NULL
