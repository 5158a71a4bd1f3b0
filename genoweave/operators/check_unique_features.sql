-- Uniquenames held by more than one feature, whatever the organism.
SELECT uniquename, count(*) AS n FROM feature GROUP BY uniquename HAVING count(*) > 1
