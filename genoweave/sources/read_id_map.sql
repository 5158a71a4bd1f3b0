-- The gene id on the last line of each alias.
SELECT alias, arg_max(gene_id, line_no) AS gene_id FROM id_alias GROUP BY alias
