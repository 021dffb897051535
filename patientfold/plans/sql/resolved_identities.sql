-- uses: clean_patients, id_redirects
SELECT coalesce(target_id, source_id) AS master_id, clean_patients.*
FROM clean_patients LEFT JOIN id_redirects USING (source_id)
WHERE source_id IS NOT NULL
