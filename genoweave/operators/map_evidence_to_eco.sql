-- Annotation evidence codes with the accession of their evidence term.
WITH ev AS (
  SELECT DISTINCT owner_id AS feature_cvterm_id, value AS evidence_code FROM prop
  WHERE owner = 'annotation' AND value IS NOT NULL
    AND type_id IN (SELECT cvterm_id FROM term WHERE name = 'evidence'))
SELECT ev.feature_cvterm_id, ev.evidence_code,
       (SELECT arg_min(accession, cvterm_id) FROM term WHERE cv_name = 'evidence_code' AND name = ev.evidence_code) AS eco_id
FROM ev
