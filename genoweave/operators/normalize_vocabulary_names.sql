-- Every mondo/... vocabulary name folded to mondo.
SELECT cvterm_id, CASE WHEN starts_with(cv_name, 'mondo/') THEN 'mondo' ELSE cv_name END AS cv_name FROM term
