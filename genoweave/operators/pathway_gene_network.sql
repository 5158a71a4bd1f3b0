-- Gene-to-gene causal edges over all models; a complex stands for its member genes.
WITH act AS (SELECT id AS m, unnest(activities) AS a FROM pathway_model),
part AS (
  SELECT m, a.enabled_by.term AS complex, unnest(a.enabled_by.has_part).term AS member FROM act
  UNION
  SELECT m, unnest(a.enabled_by.part_of).term, a.enabled_by.term FROM act),
entity AS (
  SELECT act.m, act.a.id AS activity, CASE WHEN part.complex IS NULL THEN act.a.enabled_by.term ELSE part.member END AS e
  FROM act LEFT JOIN part ON part.m = act.m AND part.complex = act.a.enabled_by.term),
acting AS (
  SELECT DISTINCT m, activity, f.uniquename AS gene FROM entity JOIN feature f ON e = 'FX:' || f.uniquename
  WHERE f.type_id IN (SELECT cvterm_id FROM term WHERE name = 'gene')),
edge AS (SELECT m, a.id AS up, unnest(a.causal_associations) AS c FROM act)
SELECT u.gene AS upstream_gene, edge.c.predicate AS predicate, d.gene AS downstream_gene, count(DISTINCT edge.m) AS n_models
FROM edge JOIN acting u ON u.m = edge.m AND u.activity = edge.up
JOIN acting d ON d.m = edge.m AND d.activity = edge.c.downstream_activity
GROUP BY ALL
