-- uses: master_records, resolved_answers, address_timeline
SELECT d.master_id, recorded_on, address_rank, line, postal_code, city
FROM (SELECT DISTINCT master_id, recorded_on FROM resolved_answers JOIN master_records USING (master_id)) d
LEFT JOIN address_timeline t
    ON t.master_id = d.master_id AND start_date <= recorded_on AND coalesce(end_date, DATE '20000-01-01') >= recorded_on
WHERE recorded_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d.master_id, recorded_on ORDER BY address_rank) = 1
