-- Closure of is_a/part_of edges with the fewest edges per relation; distances are
-- enumerated up to twice the number of graph nodes, which bounds every shortest path.
WITH RECURSIVE
edges AS (
  SELECT DISTINCT e.subject_id AS s, e.object_id AS o, t.name AS rel
  FROM term_edge e JOIN term t ON t.cvterm_id = e.type_id WHERE t.name IN ('is_a', 'part_of')),
bound AS (SELECT 2 * count(*) + 1 AS b FROM (SELECT s FROM edges UNION SELECT o FROM edges)),
walk(s, o, rel, d) AS (
  SELECT s, o, rel, 1 FROM edges
  UNION
  SELECT w.s, e.o, CASE WHEN w.rel = 'is_a' AND e.rel = 'is_a' THEN 'is_a' ELSE 'part_of' END, w.d + 1
  FROM walk w JOIN edges e ON e.s = w.o
  WHERE w.d < (SELECT b FROM bound))
SELECT s AS subject_id, o AS object_id, rel AS relation, CAST(min(d) AS INTEGER) AS distance
FROM walk WHERE s <> o GROUP BY s, o, rel
