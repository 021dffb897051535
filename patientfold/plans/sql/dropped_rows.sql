-- uses: rows_per_id, resolve_ids, master_records
SELECT extract_name, source_id,
       CASE WHEN source_id IS NULL THEN 'missing_id'
            WHEN source_id NOT IN (SELECT source_id FROM id_redirects) THEN 'unknown_id'
            WHEN source_id IN (SELECT a.source_id FROM id_redirects a JOIN id_redirects b ON b.source_id = a.target_id)
                THEN 'target_redirected'
            ELSE 'target_without_patient' END AS reason,
       n_rows
FROM rows_per_id ANTI JOIN (SELECT source_id FROM resolve_ids JOIN master_records USING (master_id)) USING (source_id)
