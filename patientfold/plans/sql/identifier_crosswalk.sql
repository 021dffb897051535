-- uses: master_records, id_redirects
SELECT *, count(*) OVER (PARTITION BY source_id) AS n_masters
FROM (SELECT master_id AS source_id, master_id, 'usual' AS id_use, true AS in_resource FROM master_records
      UNION ALL
      SELECT source_id, master_id, 'old', list_contains(source_ids, source_id)
      FROM id_redirects JOIN master_records ON master_id = target_id
      WHERE source_id != target_id)
