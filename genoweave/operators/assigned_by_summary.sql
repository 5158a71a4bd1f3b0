-- assigned_by property rows of annotations, counted per exact value.
SELECT count(*) AS count, value
FROM prop
WHERE owner = 'annotation' AND type_id IN (SELECT cvterm_id FROM term WHERE name = 'assigned_by')
GROUP BY value
ORDER BY count, value
