-- Status of every gene: best evidence for a biological process, else an ortholog in another organism.
WITH gene AS (SELECT * FROM feature WHERE type_id IN (SELECT cvterm_id FROM term WHERE name = 'gene')),
ortholog AS (
  SELECT a.feature_id AS x, b.feature_id AS y
  FROM feature_edge e JOIN gene a ON a.feature_id = e.subject_id JOIN gene b ON b.feature_id = e.object_id
  WHERE a.organism_id <> b.organism_id AND e.type_id IN (SELECT cvterm_id FROM term WHERE name = 'orthologous_to')),
owner AS (
  SELECT feature_id AS f, feature_id AS g FROM gene
  UNION
  SELECT r.feature_id, e.object_id FROM feature r JOIN feature_edge e ON e.subject_id = r.feature_id
  WHERE r.type_id IN (SELECT cvterm_id FROM term WHERE name LIKE '%RNA')
    AND e.type_id IN (SELECT cvterm_id FROM term WHERE name = 'part_of')),
process AS (
  SELECT cvterm_id FROM term WHERE cv_name = 'biological_process'
  UNION
  SELECT x.cvterm_id FROM term x JOIN term_edge e ON e.subject_id = x.cvterm_id JOIN term b ON b.cvterm_id = e.object_id
  WHERE x.cv_name = 'annotation extension terms' AND b.cv_name = 'biological_process'
    AND e.type_id IN (SELECT cvterm_id FROM term WHERE name = 'is_a')),
class AS (
  SELECT c.name AS code, min(p.value) AS class
  FROM (SELECT name, min(cvterm_id) AS id FROM term WHERE cv_name = 'evidence_code' GROUP BY name) c
  JOIN prop p ON p.owner = 'term' AND p.owner_id = c.id
  WHERE p.type_id IN (SELECT cvterm_id FROM term WHERE name = 'throughput_type') GROUP BY c.name),
known AS (
  SELECT o.g, c.class FROM annotation a JOIN owner o ON o.f = a.feature_id
  JOIN prop p ON p.owner = 'annotation' AND p.owner_id = a.feature_cvterm_id JOIN class c ON c.code = p.value
  WHERE NOT a.is_not AND a.cvterm_id IN (SELECT cvterm_id FROM process) AND c.class IS NOT NULL
    AND p.type_id IN (SELECT cvterm_id FROM term WHERE name = 'evidence'))
SELECT feature_id AS gene_id, uniquename AS gene_uniquename,
       CASE WHEN feature_id IN (SELECT g FROM known WHERE class = 'low throughput') THEN 'published'
            WHEN feature_id IN (SELECT g FROM known) THEN 'biological role inferred'
            WHEN feature_id IN (SELECT x FROM ortholog UNION SELECT y FROM ortholog) THEN 'conserved unknown'
            ELSE 'uncharacterized' END AS status
FROM gene
