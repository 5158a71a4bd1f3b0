-- Whether each curator-role value of a publication is exactly 'community'.
SELECT DISTINCT p.owner_id AS pub_id, p.value = 'community' AS flag
FROM prop p
WHERE p.owner = 'publication'
  AND p.type_id IN (SELECT cvterm_id FROM term WHERE name = 'canto_curator_role')
  AND p.owner_id IN (SELECT pub_id FROM pub)
