-- Facts of the incoming annotation lines and of the warehouse, side by side.
WITH type_term AS (SELECT cvterm_id, name FROM term),
line AS (
  SELECT DISTINCT file, line_no, string_split(text, chr(9)) AS f FROM gaf_line WHERE text <> '' AND text NOT LIKE '!%'),
gene AS (
  SELECT uniquename, min(feature_id) AS feature_id FROM feature
  WHERE type_id IN (SELECT cvterm_id FROM type_term WHERE name = 'gene') GROUP BY uniquename HAVING count(*) = 1),
go AS (SELECT accession, min(cvterm_id) AS cvterm_id FROM term WHERE accession IS NOT NULL GROUP BY accession),
paper AS (SELECT uniquename, min(pub_id) AS pub_id FROM pub GROUP BY uniquename),
incoming AS (
  SELECT feature_id, cvterm_id, pub_id, list_contains(string_split(coalesce(f[4], ''), '|'), 'NOT') AS is_not,
         coalesce(list_sort(list(DISTINCT f[7]) FILTER (f[7] <> '')), []) AS codes
  FROM line JOIN gene ON gene.uniquename = f[2] JOIN go ON accession = f[5]
  JOIN paper ON paper.uniquename = string_split(f[6], '|')[1]
  WHERE len(f) >= 15 AND f[13] = 'taxon:70001' GROUP BY ALL),
base AS (
  SELECT a.feature_cvterm_id, t.cvterm_id, t.cv_name FROM annotation a JOIN term t USING (cvterm_id)
  WHERE t.cv_name <> 'annotation extension terms'
  UNION
  SELECT a.feature_cvterm_id, b.cvterm_id, b.cv_name FROM annotation a JOIN term t USING (cvterm_id)
  JOIN term_edge e ON e.subject_id = t.cvterm_id JOIN term b ON b.cvterm_id = e.object_id
  WHERE t.cv_name = 'annotation extension terms' AND e.type_id IN (SELECT cvterm_id FROM type_term WHERE name = 'is_a')),
code AS (
  SELECT owner_id, value FROM prop
  WHERE owner = 'annotation' AND type_id IN (SELECT cvterm_id FROM type_term WHERE name = 'evidence')),
held AS (
  SELECT a.feature_id, base.cvterm_id, a.pub_id, a.is_not,
         coalesce(list_sort(list(DISTINCT code.value) FILTER (code.value <> '')), []) AS codes
  FROM annotation a JOIN base USING (feature_cvterm_id) JOIN feature USING (feature_id)
  LEFT JOIN code ON code.owner_id = a.feature_cvterm_id
  WHERE base.cv_name IN ('biological_process', 'molecular_function', 'cellular_component')
    AND feature.type_id IN (SELECT cvterm_id FROM type_term WHERE name = 'gene')
    AND feature.organism_id IN (SELECT owner_id FROM prop JOIN type_term ON type_id = cvterm_id
                                WHERE owner = 'organism' AND name = 'taxon_id' AND value = '70001')
  GROUP BY ALL)
SELECT feature_id, cvterm_id, pub_id, is_not,
       CASE WHEN held.codes IS NULL THEN 'new' WHEN incoming.codes IS NULL THEN 'missing'
            WHEN incoming.codes = held.codes THEN 'unchanged' ELSE 'changed' END AS status,
       coalesce(incoming.codes, []) AS incoming_evidence, coalesce(held.codes, []) AS warehouse_evidence
FROM incoming FULL JOIN held USING (feature_id, cvterm_id, pub_id, is_not)
