-- Processes over-represented among the genes of each phenotype, by the hypergeometric test.
WITH RECURSIVE
edges AS (
  SELECT DISTINCT e.subject_id AS s, e.object_id AS o
  FROM term_edge e JOIN term t ON t.cvterm_id = e.type_id WHERE t.name IN ('is_a', 'part_of')),
reach(s, o) AS (SELECT s, o FROM edges UNION SELECT r.s, e.o FROM reach r JOIN edges e ON e.s = r.o),
up AS (SELECT s, o FROM reach UNION SELECT cvterm_id, cvterm_id FROM term),
lifted AS (SELECT DISTINCT a.feature_id AS f, up.o AS c, t.cv_name FROM annotation a JOIN up ON up.s = a.cvterm_id
           JOIN term t ON t.cvterm_id = up.o WHERE NOT a.is_not),
gene AS (SELECT * FROM feature WHERE type_id IN (SELECT cvterm_id FROM term WHERE name = 'gene')),
edge AS (SELECT e.subject_id AS s, e.object_id AS o, t.name AS type FROM feature_edge e JOIN term t ON t.cvterm_id = e.type_id),
owner AS (
  SELECT feature_id AS f, feature_id AS g FROM gene
  UNION
  SELECT r.feature_id, e.o FROM feature r JOIN edge e ON e.s = r.feature_id JOIN gene ON gene.feature_id = e.o
  WHERE e.type = 'part_of' AND r.type_id IN (SELECT cvterm_id FROM term WHERE name LIKE '%RNA')),
process AS (SELECT DISTINCT l.c, o.g FROM lifted l JOIN owner o ON o.f = l.f WHERE l.cv_name = 'biological_process'),
phenotype AS (
  SELECT DISTINCT l.c, i.o AS g FROM lifted l JOIN edge p ON p.o = l.f AND p.type = 'part_of'
  JOIN edge i ON i.s = p.s AND i.type = 'instance_of' JOIN gene ON gene.feature_id = i.o
  WHERE l.cv_name = 'phenotype' AND i.o IN (SELECT g FROM process)),
counts AS (
  SELECT h.c AS phenotype_id, p.c AS process_id, count(*) AS n_shared,
         (SELECT count(*) FROM phenotype x WHERE x.c = h.c) AS n_phenotype,
         (SELECT count(*) FROM process x WHERE x.c = p.c) AS n_process,
         (SELECT count(DISTINCT g) FROM process) AS n_population
  FROM phenotype h JOIN process p ON p.g = h.g GROUP BY h.c, p.c),
terms AS (
  SELECT *, unnest(range(greatest(n_shared, n_phenotype + n_process - n_population), least(n_phenotype, n_process) + 1)) AS i
  FROM counts),
tested AS (
  SELECT * EXCLUDE i, least(1, sum(exp(
    lgamma(n_process + 1) - lgamma(i + 1) - lgamma(n_process - i + 1)
    + lgamma(n_population - n_process + 1) - lgamma(n_phenotype - i + 1)
    - lgamma(n_population - n_process - n_phenotype + i + 1)
    - lgamma(n_population + 1) + lgamma(n_phenotype + 1) + lgamma(n_population - n_phenotype + 1)))) AS p_value
  FROM terms GROUP BY ALL),
ranked AS (
  SELECT *, p_value * count(*) OVER (PARTITION BY phenotype_id)
            / row_number() OVER (PARTITION BY phenotype_id ORDER BY p_value) AS scaled
  FROM tested)
SELECT phenotype_id, process_id, n_shared, n_phenotype, n_process, n_population, p_value,
       least(1, min(scaled) OVER (PARTITION BY phenotype_id ORDER BY p_value DESC
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS q_value
FROM ranked
