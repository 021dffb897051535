-- uses: master_records, identity_rows, address_timeline, resolved_addresses, latest_opt_out, resolved_answers
WITH sources AS (
    SELECT master_id, 'identity' AS element, 1 AS position, source_id
    FROM master_records m JOIN identity_rows r ON r.source_id = m.master_id
    WHERE (m.birth_name, m.usual_name, m.given_names, m.birth_date, m.gender, m.death_date, m.valid_until)
        IS NOT DISTINCT FROM (r.birth_name, r.usual_name, r.given_names, r.birth_date, r.gender, r.death_date, r.valid_until)
    UNION ALL
    SELECT master_id, 'address', address_rank, source_id
    FROM address_timeline t JOIN resolved_addresses r USING (master_id)
    WHERE (t.line, t.postal_code, t.city, t.country, t.start_date, t.end_date)
        IS NOT DISTINCT FROM (r.line, r.postal_code, r.city, r.country, r.start_date, r.end_date)
    UNION ALL
    SELECT master_id, 'opt_out', 1, source_id
    FROM latest_opt_out l JOIN resolved_answers r USING (master_id, opted_out)
    WHERE l.recorded_on IS NOT DISTINCT FROM r.recorded_on)
SELECT master_id, element, position, list(DISTINCT source_id ORDER BY source_id) AS source_ids, count(*) AS n_rows,
       bool_and(source_id != master_id) AS inherited
FROM sources SEMI JOIN master_records USING (master_id)
GROUP BY master_id, element, position
