-- uses: life_cycle_rows, id_redirects
SELECT source_id, status, target_id, modified_on,
       (SELECT count(*) FROM id_redirects r
        WHERE r.source_id = l.source_id AND r.target_id IS DISTINCT FROM l.target_id) AS n_stale_redirects
FROM life_cycle_rows l
QUALIFY row_number() OVER (
    PARTITION BY source_id ORDER BY modified_on DESC NULLS LAST, status DESC NULLS LAST, target_id) = 1
