-- uses: address_rows, id_redirects
SELECT coalesce(target_id, source_id) AS master_id, address_rows.*
FROM address_rows LEFT JOIN id_redirects USING (source_id)
WHERE source_id IS NOT NULL
