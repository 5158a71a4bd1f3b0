-- Evidence property rows of annotations, counted per value (null is a group).
SELECT count(*) AS count, value
FROM prop
WHERE owner = 'annotation' AND type_id IN (SELECT cvterm_id FROM term WHERE name = 'evidence')
GROUP BY value
ORDER BY count, value
