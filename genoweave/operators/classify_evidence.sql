-- Annotation evidence codes with the long name and throughput class of their term.
WITH ev AS (
  SELECT DISTINCT owner_id AS feature_cvterm_id, value AS evidence_code FROM prop
  WHERE owner = 'annotation' AND value IS NOT NULL
    AND type_id IN (SELECT cvterm_id FROM term WHERE name = 'evidence')),
code AS (SELECT name, min(cvterm_id) AS id FROM term WHERE cv_name = 'evidence_code' GROUP BY name),
tp AS (SELECT p.owner_id, t.name AS pname, min(p.value) AS v FROM prop p JOIN term t ON t.cvterm_id = p.type_id
       WHERE p.owner = 'term' GROUP BY ALL)
SELECT ev.feature_cvterm_id, ev.evidence_code,
       (SELECT v FROM tp WHERE tp.owner_id = code.id AND pname = 'evidence_name') AS evidence_name,
       (SELECT v FROM tp WHERE tp.owner_id = code.id AND pname = 'throughput_type') AS throughput_type
FROM ev LEFT JOIN code ON code.name = ev.evidence_code
