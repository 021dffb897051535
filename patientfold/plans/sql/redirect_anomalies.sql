-- uses: life_cycle_rows, id_redirects
SELECT source_id, 'no_target' AS issue
FROM life_cycle_rows WHERE status = 'DEPRECIE' AND source_id NOT IN (SELECT source_id FROM id_redirects)
UNION SELECT source_id, 'self_redirect' FROM id_redirects WHERE source_id = target_id
UNION SELECT source_id, 'several_targets' FROM id_redirects GROUP BY source_id HAVING count(*) > 1
UNION SELECT a.source_id, 'chained' FROM id_redirects a JOIN id_redirects b ON b.source_id = a.target_id
      WHERE a.target_id != a.source_id AND b.target_id != b.source_id
UNION SELECT source_id, 'target_without_patient' FROM id_redirects ANTI JOIN patients ON target_id = $trimmed(ipp)
UNION SELECT source_id, 'also_active' FROM life_cycle_rows GROUP BY source_id HAVING count(DISTINCT status) = 2
UNION SELECT source_id, 'unknown_status' FROM life_cycle_rows WHERE status IS NULL
