-- uses: rows_per_id, id_redirects
SELECT extract_name, source_id, coalesce(target_id, source_id) AS master_id, n_rows
FROM rows_per_id LEFT JOIN id_redirects USING (source_id)
WHERE source_id IS NOT NULL
