-- Distinct features per term counting annotations to the term and to its descendants.
WITH RECURSIVE
edges AS (
  SELECT DISTINCT e.subject_id AS s, e.object_id AS o
  FROM term_edge e JOIN term t ON t.cvterm_id = e.type_id WHERE t.name IN ('is_a', 'part_of')),
reach(s, o) AS (SELECT s, o FROM edges UNION SELECT r.s, e.o FROM reach r JOIN edges e ON e.s = r.o),
pos AS (SELECT DISTINCT feature_id, cvterm_id FROM annotation WHERE NOT is_not),
lifted AS (
  SELECT feature_id, cvterm_id, true AS direct FROM pos
  UNION ALL
  SELECT p.feature_id, r.o, false FROM pos p JOIN reach r ON r.s = p.cvterm_id WHERE r.o <> r.s)
SELECT cvterm_id, count(DISTINCT feature_id) AS n_features,
       count(DISTINCT CASE WHEN direct THEN feature_id END) AS n_direct
FROM lifted GROUP BY cvterm_id
