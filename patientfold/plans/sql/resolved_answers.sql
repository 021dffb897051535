-- uses: clean_opt_outs, id_redirects
SELECT coalesce(target_id, source_id) AS master_id, clean_opt_outs.*
FROM clean_opt_outs LEFT JOIN id_redirects USING (source_id)
WHERE source_id IS NOT NULL
