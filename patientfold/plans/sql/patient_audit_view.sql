-- uses: master_records, address_timeline, latest_opt_out
SELECT m.master_id, birth_name, given_names, gender,
       len(source_ids)::INT AS n_ids,
       (SELECT count(*) FROM address_timeline t WHERE t.master_id = m.master_id) AS n_addresses,
       (SELECT city FROM address_timeline t WHERE t.master_id = m.master_id AND address_rank = 1) AS home_city,
       opted_out,
       l.master_id IS NOT NULL AS answered
FROM master_records m LEFT JOIN latest_opt_out l ON l.master_id = m.master_id
