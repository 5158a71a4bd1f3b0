-- Experimental annotations of orthologs that a gene neither has, implies nor contradicts.
WITH RECURSIVE
edges AS (
  SELECT DISTINCT e.subject_id AS s, e.object_id AS o
  FROM term_edge e JOIN term t ON t.cvterm_id = e.type_id WHERE t.name IN ('is_a', 'part_of')),
reach(s, o) AS (SELECT s, o FROM edges UNION SELECT r.s, e.o FROM reach r JOIN edges e ON e.s = r.o),
up AS (SELECT s, o FROM reach UNION SELECT cvterm_id, cvterm_id FROM term),
gene AS (SELECT * FROM feature WHERE type_id IN (SELECT cvterm_id FROM term WHERE name = 'gene')),
ortholog AS (
  SELECT a.feature_id AS x, b.feature_id AS y
  FROM feature_edge e JOIN gene a ON a.feature_id IN (e.subject_id, e.object_id)
  JOIN gene b ON b.feature_id IN (e.subject_id, e.object_id)
  WHERE a.organism_id <> b.organism_id AND e.type_id IN (SELECT cvterm_id FROM term WHERE name = 'orthologous_to')),
owner AS (
  SELECT feature_id AS f, feature_id AS g FROM gene
  UNION
  SELECT r.feature_id, e.object_id FROM feature r JOIN feature_edge e ON e.subject_id = r.feature_id
  JOIN gene ON gene.feature_id = e.object_id
  WHERE r.type_id IN (SELECT cvterm_id FROM term WHERE name LIKE '%RNA')
    AND e.type_id IN (SELECT cvterm_id FROM term WHERE name = 'part_of')),
stated AS (SELECT a.feature_cvterm_id AS id, o.g, a.cvterm_id AS c, a.is_not FROM annotation a JOIN owner o ON o.f = a.feature_id),
class AS (
  SELECT c.name AS code, min(p.value) AS class
  FROM (SELECT name, min(cvterm_id) AS id FROM term WHERE cv_name = 'evidence_code' GROUP BY name) c
  JOIN prop p ON p.owner = 'term' AND p.owner_id = c.id
  WHERE p.type_id IN (SELECT cvterm_id FROM term WHERE name = 'throughput_type') GROUP BY c.name),
experimental AS (
  SELECT p.owner_id AS id FROM prop p JOIN class ON class.code = p.value
  WHERE p.owner = 'annotation' AND class.class IN ('low throughput', 'high throughput')
    AND p.type_id IN (SELECT cvterm_id FROM term WHERE name = 'evidence')),
proposal AS (
  SELECT o.x AS g, s.c, o.y AS source FROM ortholog o JOIN stated s ON s.g = o.y JOIN term t ON t.cvterm_id = s.c
  WHERE NOT s.is_not AND s.id IN (SELECT id FROM experimental) AND NOT t.is_obsolete
    AND t.cv_name IN ('biological_process', 'molecular_function', 'cellular_component')),
present AS (SELECT DISTINCT s.g, up.o AS c FROM stated s JOIN up ON up.s = s.c WHERE NOT s.is_not),
refused AS (SELECT DISTINCT s.g, up.s AS c FROM stated s JOIN up ON up.o = s.c WHERE s.is_not)
SELECT p.g AS gene_id, p.c AS cvterm_id, 'ISO' AS evidence_code, list(DISTINCT p.source ORDER BY p.source) AS source_gene_ids
FROM proposal p ANTI JOIN present ON present.g = p.g AND present.c = p.c
WHERE NOT EXISTS (SELECT 1 FROM refused r WHERE r.g = p.g AND r.c = p.c)
GROUP BY p.g, p.c
